"""From raw documents to training shards, in five stages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory, so losing an executor only recomputes part of one stage. Every stage returns an empty
DataFrame for empty input and ignores columns other than the five in ``DOCUMENT_COLUMNS``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from closebook.llm.decontamination import find_contamination
from closebook.llm.language import identify_languages, train_language_dictionaries
from closebook.llm.mixing import apply_mix
from closebook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from closebook.llm.queries import SHARDS, build_production_mix, read_corpus_table
from closebook.llm.sharding import assign_shards, write_shards
from closebook.session import build_session, new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, dropping null, letterless and ambiguous texts."""
    identified_df = identify_languages(docs, train_language_dictionaries(docs)).where(
        "NOT rejected"
    )
    return identified_df.withColumn("lang", identified_df["lang_pred"]).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% shingle similarity, keeping the lowest id. Keep all texts with no words."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Others, even null texts, are unchanged."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0-2 times so that every source, including null, meets its target."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return apply_mix(docs, build_production_mix(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates."""
    return assign_shards(docs.select(DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the shards and their manifest")
    arguments = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), arguments.data), arguments.out)
