"""Skew tests: a passage shared by most documents is linked and parsed in bounded-size batches."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from closebook.llm.seeds import link_seeds
from closebook.llm.substrings import assign_route_blocks, find_repeated_factors
from tests.compare import get_physical_plan
from tests.llm.made_up import create_df


def test_seed_shared_by_all_chunks_is_linked_in_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    chunks_df = spark.range(24, numPartitions=4).selectExpr(
        "id * 7 % 24 AS doc",
        "0L AS version",
        "0 AS start",
        "concat('a b c own', id) AS text",
    )
    links_df = link_seeds(chunks_df, seed=3, window=3, at_once=2)
    assert re.search(
        r"FlatMapGroupsInArrow.*\n(.*Project.*\n)?.*Sort \[bucket.*key",
        get_physical_plan(links_df),
    )
    actual = links_df.collect()
    assert sorted(row.doc for row in actual) == list(range(1, 24))
    assert all(
        row.source_doc < row.doc and row.start == row.source_start == 0
        for row in actual
    )


def test_hot_source_routes_are_split_across_blocks_without_row_loss(spark):
    routes_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc",
        "0L AS version",
        "0 AS cell",
        "struct(if(id % 3 = 0, -1, id div 6)) AS source",
    )
    assigned_df = assign_route_blocks(routes_df, per_block=100)
    block_stats = (
        assigned_df.groupBy("block").count().agg(F.sum("count"), F.max("count")).first()
    )
    split_sources_df = (
        assigned_df.groupBy("source")
        .agg(count_distinct("block").alias("n"))
        .where("n > 1")
    )
    assert block_stats[0] == 30_000 and block_stats[1] < 600
    assert [row.source[0] for row in split_sources_df.collect()] == [-1]


def test_finds_all_duplicate_passages_when_source_spans_many_blocks(spark):
    passage = " ".join(f"shared{n}" for n in range(30))
    docs = create_df(spark, [(n, f"before{n} {passage} after{n}") for n in range(200)])
    factors = find_repeated_factors(docs, routes_per_block=4).collect()
    assert sorted((row.doc, row.start, row.stop) for row in factors) == [
        (n, 1, 31) for n in range(1, 200)
    ]
    assert all(row.source_doc < row.doc and row.source_start == 1 for row in factors)
