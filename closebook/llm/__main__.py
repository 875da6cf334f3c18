"""Run one corpus job on a data folder: ``python -m closebook.llm JOB --data DIR --out DIR``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.llm import queries
from closebook.llm.decontamination import find_contamination, remove_spans
from closebook.llm.manifest import Manifest, write_manifest
from closebook.llm.similar_vectors import measure_recall
from closebook.llm.substrings import remove_repeats
from closebook.queries import Query
from closebook.session import build_session


def decontaminated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with every benchmark passage cut out, however small a share it is."""
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    found = find_contamination(
        docs, queries.read_corpus_table(spark, data_dir, "benchmark")
    )
    return remove_spans(found).select("doc_id", "text", "n_hit", "contaminated")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 20 words or more that also stand earlier."""
    return remove_repeats(queries.read_corpus_table(spark, data_dir, "documents"))


def vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of true links that the vector index finds, by brute force on a sample."""
    embeddings = queries.read_corpus_table(spark, data_dir, "embeddings")
    recall = measure_recall(embeddings, queries.near_duplicate_vectors(spark, data_dir))
    return spark.createDataFrame([(recall,)], "recall double")


JOBS = (
    queries.language_id,
    queries.language_model_scores,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_texts,
    queries.near_duplicate_vectors,
    vector_recall,
    queries.boilerplate_removal,
    queries.benchmark_contamination,
    decontaminated_texts,
    queries.substring_removal,
    texts_without_repeats,
    queries.phrase_collocations,
    queries.source_mix,
    queries.hilbert_shards,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the whole result of one job as Parquet, or write or verify a manifest."""
    args = _build_parser().parse_args(arguments)
    args.run(build_session(args.job), args)


def _write_result(job: Query, spark: SparkSession, args: Namespace) -> None:
    job(spark, args.data).write.parquet(args.out)


def _write_manifest(spark: SparkSession, args: Namespace) -> None:
    """Store a Merkle manifest of the documents, and print the root to keep."""
    print(
        write_manifest(
            queries.read_corpus_table(spark, args.data, "documents"), args.out
        ).root
    )


def _verify_manifest(spark: SparkSession, args: Namespace) -> None:
    """List the documents that a copy has changed, added or lost; fail if there are any."""
    manifest = Manifest(spark, args.manifest)
    if manifest.root != args.root:
        raise SystemExit(f"the manifest has another root: {manifest.root}")
    copy = queries.read_corpus_table(spark, args.data, "documents")
    manifest.differences(copy).write.parquet(args.out)
    if count := spark.read.parquet(args.out).count():
        raise SystemExit(f"{count} documents differ; they are listed in {args.out}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "closebook.llm", description="Prepare a text corpus for training."
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")

    def command(described: Callable, run: Callable) -> ArgumentParser:
        name = described.__name__.lstrip("_")
        about = described.__doc__.replace("%", "%%")
        added = jobs.add_parser(name, help=about)
        added.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        added.add_argument("--out", required=True, help="a new folder for the result")
        added.set_defaults(run=run)
        return added

    for job in JOBS:
        command(job, partial(_write_result, job))
    command(_write_manifest, _write_manifest)
    verify = command(_verify_manifest, _verify_manifest)
    verify.add_argument(
        "--manifest", required=True, help="the folder of write_manifest"
    )
    verify.add_argument("--root", required=True, help="the root that it printed")
    return parser


if __name__ == "__main__":
    main()
