"""Queries that run each corpus operator with its production settings on a data directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet. Queries
that train a model exclude a fixed fold of the documents and mark it ``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    to_json,
)

from closebook.functions.text import null_to_empty
from closebook.llm.boilerplate import find_boilerplate_lines, remove_lines
from closebook.llm.collocations import top_collocations
from closebook.llm.decontamination import find_contamination
from closebook.llm.language import identify_languages, train_language_dictionaries
from closebook.llm.language_model import score_subwords, train_language_model
from closebook.llm.mixing import (
    sample_balanced_mix,
    assign_cyclic_weights,
    compute_source_targets,
    compute_corpus_stats,
)
from closebook.llm.near_duplicates import find_near_duplicate_groups
from closebook.llm.quality import score_quality, train_quality_model
from closebook.llm.sharding import assign_shards
from closebook.llm.similar_vectors import group_similar_vectors
from closebook.llm.substrings import remove_repeats
from closebook.llm.subwords import SubwordVocabulary
from closebook.llm.toxicity import score_toxicity, train_toxicity_model
from closebook.llm.unigrams import count_unigrams, score_tokenised, tokenise
from closebook.llm.words import WORD_PATTERN
from closebook.sources.books import table_path

SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
WORD_BUDGET_RATIO = 1.5
MAX_REPEATS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Sample 1.5x the corpus word count with source weights 3, 1, 2 and at most two copies each."""
    corpus_stats = compute_corpus_stats(docs)
    weights = assign_cyclic_weights(corpus_stats, SOURCE_WEIGHTS)
    return sample_balanced_mix(
        corpus_stats,
        compute_source_targets(corpus_stats, weights, WORD_BUDGET_RATIO, MAX_REPEATS),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the compression margin as its score."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=4, held_out=2)
    predictions = identify_languages(
        docs, train_language_dictionaries(docs.where("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "margin AS score", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=10, held_out=0)
    unigrams = count_unigrams(docs, ~col("held_out"))
    subwords = SubwordVocabulary.read()
    tokenised = tokenise(docs.select("doc_id", "held_out", "text"), unigrams, subwords)
    model = train_language_model(tokenised.where("NOT held_out"), subwords)
    return score_tokenised(score_subwords(tokenised, model), unigrams).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("model_log10").alias("score"),
        "n_subwords",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=3, held_out=1)
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_in_fold(folds=3, number=1)
    )
    return _select_predictions(
        score_quality(docs, train_quality_model(docs, labels)), "quality_score", 0.5
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, clustered by language, source and size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", crc32(col("text").cast("binary")))
    return assign_shards(docs, SHARDS, law="rows", keep_text=False).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    mix = build_production_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by four sources, or by four distinct texts across two sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_lines(docs, find_boilerplate_lines(docs, min_sites=4, min_texts=4))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of hostile clauses."""
    docs = _read_documents_with_holdout(spark, data_dir, folds=4, held_out=2)
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_in_fold(folds=4, number=2)
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return _select_predictions(
        scored, "toxicity", 0.3, size("clauses").alias("n_clauses")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matching items and spans to remove."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        to_json("spans").alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    collocations = top_collocations(read_corpus_table(spark, data_dir, "documents"))
    count_exprs = "count AS a", "left AS l", "right AS r", "words AS n"
    return collocations.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that also occur earlier, and summarise the result per document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining_words = regexp_extract_all(null_to_empty("text"), lit(WORD_PATTERN), 0)
    cleaned = remove_repeats(docs, window=20).withColumn("kept", remaining_words)
    return cleaned.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        to_json("spans").alias("spans"),
    )


def _is_in_fold(folds: int, number: int) -> Column:
    """Check whether ``doc_id`` hashes to fold ``number``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        number
    )


def _read_documents_with_holdout(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.withColumn("held_out", _is_in_fold(folds, held_out))


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", col(score_col).alias("score"), predicted, *extra_cols
    )
