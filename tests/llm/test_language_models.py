"""Test the attention network against its definition, and both language models on small corpora."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.llm.attention import Network, build_sliding_windows
from closebook.llm.language_model import score_subwords, train_language_model
from closebook.llm.queries import language_model_scores
from closebook.llm.ragged import lengths_to_offsets, offsets_to_parent_indices
from closebook.llm.subword_classes import cluster_by_context, bin_by_spelling
from closebook.llm.subwords import SubwordVocabulary, with_subwords
from closebook.llm.unigrams import (
    count_unigrams,
    score_tokenised,
    score_unigrams,
    tokenise,
)
from closebook.session import materialise
from tests.llm.made_up import index_by_id, create_df, generate_text

PHRASES = [
    "red apples fall",
    "old ships sink slowly",
    "green frogs jump",
    "tall towers lean left",
]


def sample_phrases(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=count))


@pytest.fixture(scope="module")
def subwords():
    return SubwordVocabulary.read()


@pytest.fixture(scope="module")
def model(spark, subwords):
    docs = create_df(spark, [(n, sample_phrases(n, 500)) for n in range(200)])
    return train_language_model(materialise(with_subwords(docs, subwords)), subwords)


@pytest.fixture
def network():
    weights = np.random.default_rng(0).normal(size=(7 + 2 * 4 + 3 + 3 * 3, 4))
    return Network(weights, members=(3, 2, 0))


def log2_probabilities_by_position(network, inputs, targets):
    mask = np.ones(inputs.shape, bool)
    return network.log2_probabilities(inputs, targets, mask).reshape(inputs.shape)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(6, size=(3, 6))
    targets = rng.integers(5, size=(3, 6))
    mask = rng.random((3, 6)) < 0.8

    def loss(weights):
        return (
            -Network(weights, network.members)
            .log2_probabilities(inputs, targets, mask)
            .sum()
        )

    perturbations = 1e-6 * np.eye(network.weights.size).reshape(
        -1, *network.weights.shape
    )
    expected = [
        (loss(network.weights + h) - loss(network.weights - h)) / 2e-6
        for h in perturbations
    ]
    row_indices, gradient = network.gradients(inputs, targets, mask)
    actual = np.zeros_like(network.weights)
    actual[row_indices] = gradient
    assert actual.ravel() == pytest.approx(expected, abs=1e-5)


def test_predictions_sum_to_one_and_are_causal(network):
    inputs = np.array([[1, 2, 3, 4], [1, 2, 6, 4]])
    log2_probs = np.array(
        [
            log2_probabilities_by_position(network, inputs, np.full((2, 4), c))
            for c in range(5)
        ]
    )
    assert np.exp2(log2_probs).sum(axis=0) == pytest.approx(np.ones((2, 4)))
    assert np.isclose(log2_probs[:, 0], log2_probs[:, 1]).all(axis=0).tolist() == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("stride", [1, 5, 8])
def test_each_token_is_scored_in_one_window_of_its_own_document(stride):
    offsets = lengths_to_offsets([1, 7, 8, 9, 13, 14, 100])
    starts, mask = build_sliding_windows(offsets, 8, stride)
    window_indices, positions = np.nonzero(mask)
    assert (starts[window_indices] + positions).tolist() == list(range(offsets[-1]))
    assert (
        offsets_to_parent_indices(offsets)[starts[window_indices]]
        == offsets_to_parent_indices(offsets)
    ).all()


def test_subwords_round_trip_to_normalised_text(subwords):
    texts = ["Hello  wörld\n😀 x <|endoftext|>", None, "", "z" * 1_000]
    ids, offsets = subwords.unpack(subwords.pack(pa.array(texts)))
    ids_per_text = np.split(ids, offsets[1:-1])
    decoded = [
        b"".join(subwords.pieces[i] for i in token_ids[:-1])
        for token_ids in ids_per_text
    ]
    assert decoded == [
        b" ".join([b"", *(text or "").encode().lower().split()]) for text in texts
    ]
    assert (ids[offsets[1:] - 1] == subwords.end_id).all()


def test_frequent_subwords_get_own_bin_and_rare_subwords_share_bins():
    vocabulary = SubwordVocabulary((b"za", b"the", b"ab", b"zb", b"aa"))
    bin_ids = bin_by_spelling(vocabulary, np.array([1, 500, 1, 1, 1, 450]), runs=10)
    assert bin_ids.tolist() == [2, 1, 0, 2, 0, 3]


def test_clusters_subwords_with_same_context_distribution():
    true_labels = np.arange(60) % 3
    context_probs = np.array([[0.8, 0.2, 0, 0], [0.2, 0.8, 0, 0], [0, 0, 0.5, 0.5]])
    context_counts = np.random.default_rng(0).multinomial(
        50 * np.arange(1, 61), context_probs[true_labels]
    )
    cluster_ids = cluster_by_context(context_counts, classes=3)

    assert sorted(cluster_ids[:3]) == [0, 1, 2]
    assert cluster_ids.tolist() == cluster_ids[true_labels].tolist()
    assert cluster_by_context(np.zeros((4, 2)), classes=3).tolist() == [0, 0, 0, 0]


def test_next_subword_probabilities_sum_to_one(subwords, model):
    history = subwords.unpack(subwords.pack(pa.array(["old ships"])))[0][:-1]
    classes, class_indices = np.unique(model.class_of, return_inverse=True)
    inputs = np.tile(history, (len(classes), 1))
    targets = np.repeat(classes, len(history)).reshape(inputs.shape)
    class_log2_probs = log2_probabilities_by_position(model.network, inputs, targets)[
        :, -1
    ]
    assert np.exp2(
        class_log2_probs[class_indices] + model.log2_shares
    ).sum() == pytest.approx(1, 1e-5)


def test_trained_model_is_sensitive_to_word_order(spark, subwords, model):
    text = sample_phrases(1_000, 100)
    shuffled = " ".join(random.Random(0).sample(text.split(), len(text.split())))
    docs = create_df(spark, [(1, text), (2, shuffled), (3, None), (4, " ")])
    actual = index_by_id(score_subwords(with_subwords(docs, subwords), model))

    assert actual[2].model_log10 < 3 * actual[1].model_log10 < 0
    assert actual[3].n_subwords == actual[4].n_subwords == 1
    assert actual[3].model_log10 == pytest.approx(actual[4].model_log10)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    scored_df = language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    attention_score, unigram_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert unigram_score < attention_score < 0


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        SubwordVocabulary.read()


def test_batched_window_scores_match_token_by_token_scores(spark, subwords, model):
    texts = [sample_phrases(1, 30), "frogs", sample_phrases(2, 4)]
    scored_df = score_subwords(
        with_subwords(create_df(spark, enumerate(texts)), subwords), model, 15
    )

    for doc_id, row in index_by_id(scored_df).items():
        ids = subwords.unpack(subwords.pack(pa.array([texts[doc_id]])))[0]
        history = [subwords.end_id]
        log2_prob = model.log2_shares[ids].sum()
        for token in ids:
            inputs = np.array([history[-model.context :]])
            targets = np.full(inputs.shape, model.class_of[token])
            log2_prob += log2_probabilities_by_position(model.network, inputs, targets)[
                0, -1
            ]
            history.append(token)
        assert row.model_log10 == pytest.approx(log2_prob * math.log10(2), rel=1e-4)


@pytest.mark.parametrize("frequent_words", [0, 5, 10_000])
def test_unigram_scores_match_reference(spark, frequent_words):
    texts = [
        *(generate_text(n, 50) for n in range(12)),
        None,
        "",
        "KA ka\tKä unseen",
        generate_text(0, 50),
    ]
    texts.append(f"{'long' * 50} " * 30)
    docs = create_df(spark, enumerate(texts))
    unigrams = count_unigrams(docs, col("doc_id") % 7 != 0)
    actual = index_by_id(score_unigrams(docs, unigrams, frequent_words=frequent_words))

    tokens_per_doc = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    counts = Counter(
        token for n, tokens in enumerate(tokens_per_doc) if n % 7 for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    assert (unigrams.tokens, unigrams.distinct) == (counts.total(), len(counts))
    for n, tokens in enumerate(tokens_per_doc):
        assert (actual[n].n_tokens, actual[n].n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / denominator) for token in tokens
        )
        assert actual[n].unigram_log10 == pytest.approx(expected, rel=1e-12)


def test_single_pass_scoring_matches_running_models_separately(spark, subwords, model):
    docs = create_df(
        spark, enumerate([sample_phrases(1, 30), None, "", generate_text(2, 80)])
    )
    docs = docs.withColumns(
        {name: lit("own") for name in ("row", "rare", "gain", "doc")}
    )
    unigrams = count_unigrams(docs, lit(True))
    tokenised_df = tokenise(docs, unigrams, subwords, frequent_words=5)
    actual = index_by_id(score_tokenised(score_subwords(tokenised_df, model), unigrams))

    per_model_dfs = score_unigrams(docs, unigrams), score_subwords(
        with_subwords(docs, subwords), model
    )
    for row in (row for scored_df in per_model_dfs for row in scored_df.collect()):
        expected = row.asDict()
        assert {name: actual[row.doc_id][name] for name in expected} == pytest.approx(
            expected
        )
