"""A baseline unigram language model with additive smoothing.

A text's tokens are its words, with A-Z lowercased, plus an end-of-text token. The vocabulary is
unbounded, so it stays in a DataFrame. Only the most frequent words are shipped to tasks, as they
are the hot keys and make up most of any text. The remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
)

from closebook.llm.ragged import lengths_to_offsets, sum_per_list, to_list_array
from closebook.llm.subwords import SubwordVocabulary
from closebook.llm.words import (
    BATCH_BYTES,
    END_OF_TEXT,
    TokenisedTexts,
    count_words,
    split_words,
    with_text_result,
)
from closebook.operators.joins import lookup
from closebook.session import materialise

MAX_FREQUENT_WORDS = 200_000

_LEVELS_PER_DOUBLING = 8
_MAX_FREQUENT_WORD_BYTES = 64
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, gain double, rare string"


@dataclass(frozen=True)
class UnigramModel:
    """Word counts from ``count_words``, with the total and distinct training token counts."""

    counts: DataFrame
    tokens: int
    distinct: int
    smoothing: float


def count_unigrams(
    docs: DataFrame, is_training: Column, smoothing: float = 0.1
) -> UnigramModel:
    """Compute exact training token counts, including duplicates. Null texts count as empty."""
    counts = materialise(count_words(docs, is_training))
    n_tokens, n_distinct = counts.agg(
        F.sum("marked"), count_if(col("marked") > 0)
    ).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct, smoothing)


def score_unigrams(
    docs: DataFrame, model: UnigramModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Replace each row's ``text`` with ``n_tokens``, ``n_known`` and ``unigram_log10``.

    A token seen ``c`` times has probability ``(c + smoothing) / (N + smoothing * (V + 1))``, given
    ``N`` training tokens and vocabulary size ``V``, and is known if ``c > 0``. A null text has only
    the end-of-text token. ``frequent_words`` limits task memory and does not affect the result.
    """
    return score_tokenised(tokenise(docs, model, frequent_words=frequent_words), model)


def tokenise(
    docs: DataFrame,
    model: UnigramModel,
    subwords: SubwordVocabulary | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Materialise the rows with ``text`` replaced by its frequent-word score and its rare words.

    If ``subwords`` is given, also pack subwords as ``with_subwords`` does, reusing the word split.
    """
    frequent_counts = _get_frequent_words(model.counts, frequent_words)
    smoothing = model.smoothing

    def tokenise_chunk(texts: pa.Array) -> list:
        words = split_words(texts)
        packed = subwords.pack_words(words) if subwords else pa.nulls(len(texts))
        return [*_score_frequent(frequent_counts, smoothing, words), packed]

    df = with_text_result(
        docs,
        "text",
        tokenise_chunk,
        f"{_PARTIAL_SCORE_SCHEMA}, subwords binary",
        BATCH_BYTES,
    )
    if subwords:
        df = df.withColumn("subwords", col("text.subwords"))
    text_with_row_id = col("text").withField("row", monotonically_increasing_id())
    return materialise(df.withColumn("text", text_with_row_id.dropFields("subwords")))


def score_tokenised(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Look up the rare words in ``tokenise`` output to produce the ``score_unigrams`` result."""
    words = explode(split("text.rare", " ")).alias("word")
    rare_df = df.where("text.rare != ''").select("text.row", words)
    known_df = model.counts.where("marked > 0").select("word", "marked")
    gain = log10(1 + col("marked") / model.smoothing)
    rare_df = lookup(rare_df, known_df, ["word"], "inner").groupBy("row")
    rare_df = rare_df.agg(
        count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )

    oov_log_prob = -math.log10(model.tokens / model.smoothing + model.distinct + 1)
    scored_doc = (
        col("doc")
        .withField("n_known", col("n_known") + col("rare_known"))
        .withField(
            "unigram_log10",
            col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain"),
        )
    )
    doc_struct = (
        struct("*").withField("n_tokens", col("text.n_tokens")).dropFields("text")
    )
    df = df.select(doc_struct.alias("doc"), "text.*").drop("rare")
    df = df.join(rare_df, "row", "left").fillna(0, ["rare_known", "rare_gain"])
    return df.select(scored_doc.alias("doc")).select("doc.*")


def _get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect ``END_OF_TEXT`` and up to ``limit`` of the most frequent short words.

    The frequency cutoff comes from a histogram, which avoids sorting the vocabulary.
    """
    counts = counts.where(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    level = floor(_LEVELS_PER_DOUBLING * log2(col("marked") + col("other")))
    histogram = sorted(counts.groupBy(level).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_levels = [
        row[0] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    frequent_df = counts.where(level.isin(top_levels) | (col("word") == END_OF_TEXT))
    return frequent_df.select("word", "marked").toArrow().combine_chunks()


def _score_frequent(
    frequent_counts: pa.Table, smoothing: float, words: TokenisedTexts
) -> tuple:
    """Compute each text's partial score from its frequent words.

    Returns the token count, the number of known frequent tokens, their log-probability gain over
    out-of-vocabulary tokens, and the remaining rare words joined by spaces.
    """
    frequent_vocab = frequent_counts["word"]
    counts = np.append(frequent_counts["marked"].to_numpy(), 0)
    word_ids = (
        pc.index_in(frequent_vocab, words.vocabulary.cast(pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    count_indices = np.full(len(words.vocabulary) + 1, -1)
    count_indices[word_ids] = np.arange(len(frequent_vocab))
    count_indices[-1] = pc.index(frequent_vocab, END_OF_TEXT).as_py()

    is_known = counts[count_indices] > 0
    gains = np.log10(1 + counts[count_indices] / smoothing)
    is_rare = (count_indices < 0)[words.ids]
    rare_words = words.vocabulary.cast(pa.string()).take(words.ids[is_rare])
    return (
        np.diff(words.bounds) + 1,
        sum_per_list(is_known[words.ids], words.bounds) + is_known[-1],
        sum_per_list(gains[words.ids], words.bounds) + gains[-1],
        pc.binary_join(
            to_list_array(rare_words, lengths_to_offsets(is_rare)[words.bounds]), " "
        ),
    )
