"""Tests for the corpus pipeline on injected bad records, edge cases and an empty corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.compare import get_physical_plan
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    replace_random_words,
    make_edge_case_tables,
    generate_text,
    table,
    write_tables,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    langs = ["ka", "ol"]
    passage = generate_text(999, 20)
    clean_rows = [
        (n, generate_text(n, 150, langs[n % 2]), langs[n % 2], f"site{n % 3}")
        for n in range(60)
    ]
    bad_rows = [
        (100, "1 2 3", "ka", "site0"),
        (101, None, "ka", "site0"),
        (200, clean_rows[0][1], "ka", "site1"),
        (201, replace_random_words(clean_rows[1][1], 0, 2), "ol", "site2"),
        (300, f"{generate_text(300, 100)} {passage}", None, "site0"),
    ]
    documents = table(clean_rows + bad_rows, DOCUMENT_SCHEMA)
    benchmark = table([(1, passage)], ITEM_SCHEMA)
    data_dir = write_tables({"documents": documents, "benchmark": benchmark}, tmp_path)

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
        assert docs_df.where("lang IS NULL").count() == 0
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()

    assert sorted(ids_by_stage["language_id"].elements()) == [*range(60), 200, 201, 300]
    assert sorted(ids_by_stage["near_dedup"].elements()) == [*range(60), 300]
    assert sorted(ids_by_stage["decontamination"].elements()) == list(range(60))
    assert Counter(row.doc_id for row in sharded_rows) == ids_by_stage["mixing"]
    assert Counter(row.source for row in sharded_rows) == {
        "site0": 40,
        "site1": 17,
        "site2": 33,
    }
    assert len({(row.shard, row.slot) for row in sharded_rows}) == 90
    assert all(row.text == clean_rows[row.doc_id][1] for row in sharded_rows)


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_and_empty_tables(
    spark, tmp_path, name, stage, is_empty
):
    data_dir = write_tables(make_edge_case_tables(), tmp_path)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df.limit(0) if is_empty else docs_df, data_dir)

    added_columns = ["size", "curve", "shard", "slot"] if name == "sharding" else []
    assert result_df.columns == DOCUMENT_COLUMNS + added_columns
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    assert (result_df.collect() == []) == is_empty
