"""A fastText-style quality classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and within-word character n-grams are hashed to rows of an embedding table.
A text is represented by the mean of its embeddings, and a softmax layer turns that into the
probabilities of bad and good quality. Both layers are trained by stochastic gradient descent.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    sum_per_list,
)
from closebook.llm.samples import sample_by_table
from closebook.llm.words import (
    TokenisedTexts,
    make_translation_table,
    mix64,
    split_words,
    with_text_columns,
)

_MAX_NGRAM_LENGTH = 4
_MIN_STEPS = 5_000
_CASED_ALPHABET = make_translation_table(string.whitespace, fold_case=False)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and bias of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 2_000,
    sample_bytes: int = 4 << 20,
    buckets: int = 1 << 18,
    embedding_dim: int = 8,
    epochs: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Samples up to ``sample_texts`` whole texts and about ``sample_bytes`` bytes per label, then
    corrects the bias for the true class priors. Null labels and labels of missing documents are
    ignored, and duplicates count once. With no labels, every text scores 0.5.
    """
    sample = sample_by_table(docs, labels, "quality", sample_texts)
    train_table = sample.collect(sample_bytes)
    texts = train_table["text"].combine_chunks()
    targets = train_table["label"].to_numpy()
    features = [
        _bag_of_features(texts[row : row + 1], buckets) for row in range(len(texts))
    ]

    rng = np.random.default_rng(seed)
    model = QualityModel(
        embeddings=np.zeros((buckets, embedding_dim), np.float32),
        output=rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
            np.float32
        ),
        bias=np.zeros(2, np.float32),
    )
    num_steps = max(epochs * len(features), _MIN_STEPS) if features else 0
    for step, row in enumerate(np.resize(rng.permutation(len(features)), num_steps)):
        _apply_gradient_step(
            model, *features[row], targets[row], learning_rate * (1 - step / num_steps)
        )

    label_counts = np.array([sample.population.get(label, 0) for label in (0, 1)])
    if len(set(targets)) == 2:
        model.bias[:] += np.log(label_counts / np.bincount(targets))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1.

    Each row is scored independently on its full text. A null or blank text uses only the bias.
    """
    # Mean pooling and the output layer are both linear, so tasks need one scalar per embedding.
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    predict = partial(
        _predict_probabilities, log_odds, float(model.bias[1] - model.bias[0])
    )
    return with_text_columns(docs, predict, "quality_score double")


def _predict_probabilities(
    log_odds: np.ndarray, bias: float, texts: pa.Array
) -> list[np.ndarray]:
    words = split_words(texts, _CASED_ALPHABET)
    word_ids, feature_rows = _word_feature_rows(words, len(log_odds))
    word_log_odds = np.bincount(word_ids, log_odds[feature_rows])[words.ids]
    total_log_odds = sum_per_list(
        word_log_odds + log_odds[_bigram_feature_rows(words, len(log_odds))],
        words.bounds,
    )
    feature_counts = sum_per_list(np.bincount(word_ids)[words.ids] + 1, words.bounds)
    return [
        np.exp(
            -np.logaddexp(0, -(total_log_odds / np.maximum(feature_counts, 1) + bias))
        )
    ]


def _word_feature_rows(
    words: TokenisedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vocabulary ids and embedding rows, one pair per word and per character n-gram."""
    padded = "".join(
        f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    char_to_word = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 2)
    )
    word_ids = [np.arange(len(words.vocabulary))]
    feature_rows = [_hash_to_row(words.hashes(), buckets)]
    ngram_hashes = code_points * _HASH_MULTIPLIER
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        within_word = char_to_word[:-offset] == char_to_word[offset:]
        word_ids.append(char_to_word[offset:][within_word])
        feature_rows.append(_hash_to_row(ngram_hashes[within_word], buckets))
    return np.concatenate(word_ids), np.concatenate(feature_rows)


def _bigram_feature_rows(words: TokenisedTexts, buckets: int) -> np.ndarray:
    """Return the embedding row of the bigram ending at each word.

    All bigrams of two identical words map to row 0, so repetition is detected in unseen words too.
    """
    hashes = words.hashes()[words.ids]
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    prev_hashes[words.bounds] = 0
    prev_hashes = prev_hashes[:-1]
    return np.where(
        prev_hashes == hashes,
        0,
        _hash_to_row(mix64(prev_hashes * _HASH_MULTIPLIER + hashes), buckets),
    )


def _hash_to_row(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).astype(np.int32)


def _bag_of_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct embedding rows and their relative frequencies."""
    words = split_words(text, _CASED_ALPHABET)
    word_ids, feature_rows = _word_feature_rows(words, buckets)
    counts = np.concatenate([np.bincount(words.ids)[word_ids], np.ones(len(words.ids))])
    feature_rows, inverse = np.unique(
        np.append(feature_rows, _bigram_feature_rows(words, buckets)),
        return_inverse=True,
    )
    return feature_rows, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
        np.float32
    )


def _apply_gradient_step(
    model: QualityModel,
    feature_rows: np.ndarray,
    weights: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """Update the model in place with one SGD step on a single text's cross-entropy loss."""
    vectors = model.embeddings.take(feature_rows, axis=0)
    mean_embedding = weights @ vectors
    logits = mean_embedding @ model.output + model.bias
    error = np.exp(logits - np.logaddexp(*logits))
    error[label] -= 1
    # Divide by the squared norm so the mean embedding moves equally far for short and long texts.
    step_sizes = weights * (rate / (weights @ weights or 1))
    model.embeddings[feature_rows] = vectors - np.outer(
        step_sizes, model.output @ error
    )
    model.output[:] -= rate * np.outer(mean_embedding, error)
    model.bias[:] -= rate * error
