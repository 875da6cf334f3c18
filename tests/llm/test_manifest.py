"""Test the Merkle manifest against in-memory reference trees on synthetic documents."""

from __future__ import annotations

import pytest

from closebook.llm import __main__ as command_line
from closebook.llm.manifest import Manifest, write_manifest
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    index_by_id,
    create_df,
    make_edge_case_tables,
    table,
    write_tables,
)
from tests.llm.plain_merkle import reference_leaf_hash, reference_merkle_proofs

SIZES = {None: 2, "": 1, "ka": 65, "ol": 16, "ру": 17, "￮": 3, "😀": 4}
LANGS = [lang for lang, size in SIZES.items() for _ in range(size)]
ROWS = [
    (n * 37 % 211 - 50, f"téxt {n}", lang, "site", n) for n, lang in enumerate(LANGS)
]


def as_tuples(proofs):
    return sorted(((*row[:4], list(map(tuple, row[4]))) for row in proofs), key=str)


@pytest.mark.parametrize(("arity", "stride"), [(2, 2), (2, 5), (3, 1)])
def test_proofs_match_reference(spark, tmp_path, arity, stride):
    manifest = write_manifest(
        create_df(spark, ROWS), str(tmp_path), arity=arity, stride=stride
    )
    expected = reference_merkle_proofs(table(ROWS, DOCUMENT_SCHEMA).to_pylist(), arity)

    assert as_tuples(manifest.proofs().collect()) == as_tuples(expected)
    stored_levels = [
        int(level_dir.name.split("-")[1])
        for level_dir in (tmp_path / "trees").iterdir()
    ]
    assert len(stored_levels) > 2 and all(
        level % stride == 0 for level in stored_levels
    )


def test_reloaded_manifest_returns_subset_proofs_and_detects_all_changes(
    spark, tmp_path
):
    write_manifest(create_df(spark, ROWS), str(tmp_path), stride=3)
    manifest = Manifest(spark, str(tmp_path))
    ids = [row[0] for row in ROWS]
    expected = [
        row
        for row in reference_merkle_proofs(table(ROWS, DOCUMENT_SCHEMA).to_pylist())
        if row[0] < -40
    ]
    subset_df = create_df(spark, ROWS).where("doc_id < -40")
    assert as_tuples(manifest.proofs(subset_df).collect()) == as_tuples(expected)

    # Deliberately corrupt the copy: change a text and a language, null a value, add a row and drop one.
    modified_rows = [
        (ids[0], "forged", *ROWS[0][2:]),
        (*ROWS[1][:2], "ka", *ROWS[1][3:]),
        ROWS[2][:4],
    ]
    corrupted_df = create_df(spark, [*modified_rows, (999, "new"), *ROWS[4:]])
    actual = index_by_id(manifest.verify(corrupted_df))
    assert {doc_id for doc_id, row in actual.items() if not row.verified} == {
        *ids[:3],
        999,
    }
    assert len(actual) == len(ROWS) and actual[999].proof is None
    assert list(index_by_id(manifest.missing_from(corrupted_df))) == [ids[3]]


def test_cli_reports_changed_missing_and_added_documents(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)

    def run_cli(job, rows, output_name, *extra_args):
        data_dir = write_tables({"documents": table(rows, DOCUMENT_SCHEMA)}, tmp_path)
        command_line.main(
            [job, "--data", data_dir, "--out", f"{tmp_path}/{output_name}", *extra_args]
        )

    run_cli("write_manifest", [(1, "a"), (2, "b"), (3, "c")], "manifest")
    verify_args = [
        "--manifest",
        f"{tmp_path}/manifest",
        "--root",
        capsys.readouterr().out.strip(),
    ]
    with pytest.raises(SystemExit, match="another root"):
        run_cli("verify_manifest", [], "none", *verify_args[:-1], "0" * 64)
    # Deliberately corrupt the copy: change one document, drop one and add one.
    with pytest.raises(SystemExit, match="3 documents differ"):
        run_cli(
            "verify_manifest", [(1, "a"), (2, "B"), (4, "d")], "found", *verify_args
        )
    actual = dict(spark.read.parquet(f"{tmp_path}/found").collect())
    assert actual == {2: "changed", 3: "lost", 4: "added"}


def test_edge_case_rows_have_valid_proofs(spark, tmp_path):
    docs_table = make_edge_case_tables()["documents"]
    docs = spark.createDataFrame(docs_table)
    manifest = write_manifest(docs, str(tmp_path))
    assert as_tuples(manifest.proofs().collect()) == as_tuples(
        reference_merkle_proofs(docs_table.to_pylist())
    )
    assert [row.verified for row in manifest.verify(docs).collect()] == [True] * len(
        docs_table
    )


def test_single_leaf_hash_is_the_root(spark, tmp_path):
    docs = create_df(spark, ROWS[:1])
    [row] = write_manifest(docs, str(tmp_path)).verify(docs).collect()
    assert row.root == row.subroot == reference_leaf_hash(docs.first().asDict())
    assert row.verified and row.proof == []


def test_verification_fails_against_empty_manifest(spark, tmp_path):
    manifest = write_manifest(create_df(spark, []), str(tmp_path))
    assert manifest.root is None and manifest.proofs().collect() == []
    assert [
        row.verified for row in manifest.verify(create_df(spark, ROWS[:1])).collect()
    ] == [False]
