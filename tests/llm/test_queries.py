"""Test every corpus query on edge-case and empty tables, and against SQL where expressible."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from closebook.expected_sql import build_expected_sql
from closebook.llm import __main__ as command_line
from closebook.llm import queries
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    index_by_id,
    make_edge_case_tables,
    table,
    write_tables,
)
from tests.workers import tasks_need_no_package

CLASSIFICATION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
COMPONENT_SCHEMA = "component_id:bigint,kept:boolean"
LEADING_COLUMNS = {
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,"
    "n_known:bigint,train_tokens:bigint,base_score:double,score:double",
    queries.quality_scores: CLASSIFICATION_SCHEMA,
    queries.hilbert_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.near_duplicate_texts: f"doc_id:bigint,n_shingles:bigint,{COMPONENT_SCHEMA}",
    queries.boilerplate_removal: "doc_id:bigint,source:string,text:string,n_lines:bigint",
    queries.toxicity_scores: CLASSIFICATION_SCHEMA,
    queries.near_duplicate_vectors: f"vec_id:bigint,n_links:bigint,{COMPONENT_SCHEMA}",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.substring_removal: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
}
NULLABLE_COLUMNS = {
    "doc_id",
    "vec_id",
    "component_id",
    "text",
    "source",
    "text_crc32",
    "grown_shard",
}

parametrize_queries = pytest.mark.parametrize(
    "query", LEADING_COLUMNS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_edge_case_tables_return_one_complete_row_per_input_row(spark, tmp_path, query):
    tables = make_edge_case_tables()
    with tasks_need_no_package():
        result = query(spark, write_tables(tables, tmp_path)).toArrow()

    input_table = tables[
        "embeddings" if "vec_id" in result.column_names else "documents"
    ]
    assert Counter(result[0].to_pylist()) == Counter(input_table[0].to_pylist())
    for name in set(result.column_names) - NULLABLE_COLUMNS:
        assert all(
            value is not None and value == value for value in result[name].to_pylist()
        )


@parametrize_queries
def test_empty_tables_return_expected_schema_and_no_rows(spark, tmp_path, query):
    tables = {
        name: arrow_table.slice(0, 0)
        for name, arrow_table in make_edge_case_tables().items()
    }
    result_df = query(spark, write_tables(tables, tmp_path))

    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.boilerplate_removal,
        queries.benchmark_contamination,
        queries.phrase_collocations,
        queries.substring_removal,
    ],
)
def test_sample_results_match_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").to_view(name)
        expected = connection.sql(build_expected_sql(query.__name__)).fetchall()
    with tasks_need_no_package():
        assert_rows_equal(query(spark, small_dir), expected)


def test_removes_boilerplate_from_corpus_with_few_sources(spark, tmp_path):
    # The notices and articles are synthetic.
    with_boilerplate = [
        (f"own {n % 3}\nAll rights reserved.", f"site{n}") for n in range(4)
    ]
    with_boilerplate += [
        (f"own {n}\nCookie notice", f"site{n % 2}") for n in range(10, 14)
    ]
    unchanged = [(f"own {n}\nhouse slogan", "site0") for n in range(20, 30)]
    unchanged += [(f"own {n}\na quotation", f"site{n % 3}") for n in range(30, 33)]
    unchanged += [("a mirrored article", f"site{n % 3}") for n in range(9)]
    rows = [
        (n, text, None, site)
        for n, (text, site) in enumerate(with_boilerplate + unchanged)
    ]
    data_dir = write_tables({"documents": table(rows, DOCUMENT_SCHEMA)}, tmp_path)
    actual = index_by_id(queries.boilerplate_removal(spark, data_dir))

    expected = [text.split("\n")[0] for text, _ in with_boilerplate] + [
        text for text, _ in unchanged
    ]
    assert [actual[n].text for n in range(len(rows))] == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.language_id,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.benchmark_contamination,
    ],
)
def test_scoring_uses_single_scan_and_no_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("by_chunk(") == plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("job", "row"),
    [("decontaminated_texts", "n_hit > 0"), ("vector_recall", "recall = 1")],
)
def test_cli_writes_job_output(spark, small_dir, tmp_path, monkeypatch, job, row):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main([job, "--data", small_dir, "--out", f"{tmp_path}/out"])
    assert not spark.read.parquet(f"{tmp_path}/out").where(row).isEmpty()
