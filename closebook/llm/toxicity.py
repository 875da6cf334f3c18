"""Clause-level toxicity scoring with a weighted finite-state grammar.

A lexicon maps words to the symbols of ``abuse_grammar``, the composed transducer scores each
clause, and a logistic curve converts a text's total into a probability. Training learns additional
abusive terms, their weights and the curve. A term is a stem, or a whole word followed by a space.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exp,
    explode,
    least,
    lit,
    substring,
    when,
)

from closebook.llm.abuse_grammar import (
    CUES,
    INSULT_WEIGHT,
    LINE,
    OFFENSIVE_CLASSES,
    PAUSE,
    QUOTE,
    STOP,
    WORD,
    Symbol,
    build_abuse_grammar,
)
from closebook.llm.ragged import (
    lengths_to_offsets,
    distinct_per_list,
    offsets_to_parent_indices,
    concat_ranges,
    sum_per_list,
)
from closebook.llm.samples import Sample, sample_by_table
from closebook.llm.words import (
    END_OF_TEXT,
    TokenisedTexts,
    make_translation_table,
    ascii_except,
    count_words,
    split_words,
    with_text_columns,
)
from closebook.session import materialise

_STEM_LENGTHS = range(4, 11)
_SPARSITY_PENALTY = 2.0
_FITTING_STEPS = 200
_WEIGHT_STEP, _MAX_WEIGHT = 0.25, 4.0
_CALIBRATION_PRIOR = 0.5

# Punctuation patterns and their replacements. An apostrophe inside a word is part of the word.
_PUNCTUATION_REPLACEMENTS = (
    ("[’ʼ]", "'"),
    ('["“”„«»]', f" {QUOTE} "),
    ("[.!?;…]+", f" {STOP} "),
    ("[,:]", f" {PAUSE} "),
    ("\n", f" {LINE} "),
    (r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "),
)
_PUNCTUATION_MARKERS = STOP + PAUSE + QUOTE + LINE
_TOKEN_TRANSLATION = make_translation_table(
    ascii_except(string.ascii_letters + string.digits + "'" + _PUNCTUATION_MARKERS)
)
_CLAUSE_TYPE = pa.struct({"text": pa.string(), "weight": pa.float64()})


@dataclass(frozen=True)
class ToxicityModel:
    """Learned term weights, cue words by language and class, and calibration parameters.

    The defaults work without training. The first language's cues also apply to clauses in any
    other language that does not list the same word.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    cues: Mapping[str, Mapping[str, str]] = field(default_factory=CUES.copy)
    intercept: float = -4.5
    slope: float = 1.4


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 20_000,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train a model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a bounded sample: up to ``sample_texts`` whole texts per label to find candidate
    terms and fit the calibration curve, and about ``sample_bytes`` of the toxic ones to select
    among the candidates. Null labels and labels of missing documents are ignored, and duplicates
    count once. Returns the untrained model unless both labels are present.
    """
    sample = sample_by_table(docs, labels, "toxic", sample_texts)
    sample = replace(sample, rows=materialise(sample.rows))
    label_counts = dict(sample.rows.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel()
    sample_weights = {
        label: sample.population[label] / label_counts[label] for label in label_counts
    }

    candidates = _find_candidate_terms(sample, sample_weights[0] / sample_weights[1])
    terms = candidates["term"].combine_chunks()
    toxic_texts = replace(sample, rows=sample.rows.where("label = 1")).collect(
        sample_bytes
    )["text"]
    clean_counts = candidates["clean"].to_numpy() * len(toxic_texts) / label_counts[1]
    is_selected = _select_terms(
        _distinct_tokens(toxic_texts.combine_chunks()), terms, clean_counts
    )
    selected = candidates.filter(is_selected)
    weights = np.log1p(
        selected["toxic"].to_numpy()
        / (selected["clean"].to_numpy() + _SPARSITY_PENALTY)
    )
    model = ToxicityModel(dict(zip(selected["term"].to_pylist(), weights.tolist())))
    return _fit_calibration_curve(model, sample.rows, sample_weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched ``clauses`` with their weights, the total ``clause_weight`` and ``toxicity``.

    Each row is scored independently on its full text. Texts without a match, including null and
    empty ones, get no clauses and the minimum probability.
    """
    schema = "clauses array<struct<text: string, weight: double>>, clause_weight double"
    docs = with_text_columns(docs, _Matcher(model).match, schema)
    log_odds = model.intercept + model.slope * col("clause_weight")
    return docs.withColumn("toxicity", 1 / (1 + exp(-log_odds)))


class _Matcher:
    """A compiled lexicon and grammar. Abuse symbol ``n`` has weight ``n * _WEIGHT_STEP``."""

    def __init__(self, model: ToxicityModel):
        weight_levels = np.arange(
            _WEIGHT_STEP, _MAX_WEIGHT + _WEIGHT_STEP, _WEIGHT_STEP
        ).tolist()
        lexicons = [
            {marker: Symbol(marker) for marker in _PUNCTUATION_MARKERS}
            for _ in model.cues or [None]
        ]
        terms = defaultdict(float, model.terms)
        for lexicon, cues in zip(lexicons, model.cues.values()):
            for kind, words in cues.items():
                for word in words.split():
                    if kind == "abuse":
                        terms[f"{word} "] = max(terms[f"{word} "], INSULT_WEIGHT)
                    else:
                        lexicon[word] = Symbol(kind)
        classes = {symbol for lexicon in lexicons for symbol in lexicon.values()} - {
            WORD
        }
        symbols = [
            WORD,
            *(Symbol("abuse", weight) for weight in weight_levels),
            *sorted(classes),
        ]
        self._arcs = build_abuse_grammar().tabulate(symbols)
        self._can_offend = np.array(
            [symbol.kind in OFFENSIVE_CLASSES for symbol in symbols]
        )
        self._ends_clause = np.array(
            [symbol.kind in (STOP, LINE) for symbol in symbols]
        )
        cues = sorted({word for lexicon in lexicons for word in lexicon})
        self._cues = pa.array(cues, pa.large_string())
        # One row per language and one column per cue. The last column covers all non-cue words.
        columns = [*cues, None]
        merged_lexicons = [lexicons[0] | lexicon for lexicon in lexicons]
        self._listed = np.array(
            [[word in lex for word in columns] for lex in lexicons], int
        )
        self._cue_symbols = np.array(
            [
                [symbols.index(lex.get(word, WORD)) for word in columns]
                for lex in merged_lexicons
            ]
        )
        self._terms = pa.array(list(terms), pa.large_string())
        self._term_weights = np.array(list(terms.values()))

    def match(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's clauses with a positive weight, and the sum of those weights."""
        words = _tokenise(texts)
        cue_ids = pc.index_in(words.vocabulary, self._cues).fill_null(-1).to_numpy()
        symbol_table = self._symbols_of(words.vocabulary, cue_ids)
        offensive_mask = self._can_offend[symbol_table].any(axis=0)
        clauses = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            sum_per_list(offensive_mask[words.ids], words.bounds)
        ):
            ids = words.ids[words.bounds[row] : words.bounds[row + 1]]
            clause_ends = np.flatnonzero(self._ends_clause[symbol_table[0, ids]])
            offsets = np.concatenate([[0], clause_ends + 1, [len(ids)]])
            symbols = symbol_table[
                np.repeat(self._languages(cue_ids[ids], offsets), np.diff(offsets)), ids
            ]
            weights = sum_per_list(
                np.array(self._arcs.weights(symbols.tolist())), offsets
            )
            for clause in np.flatnonzero(weights > 0):
                tokens = words.vocabulary.take(
                    ids[offsets[clause] : offsets[clause + 1]]
                )
                clause_text = " ".join(tokens.to_pylist()).strip(f" {STOP}{LINE}")
                clauses[row].append((clause_text, weights[clause]))
        totals = [sum(weight for _, weight in row_clauses) for row_clauses in clauses]
        return pa.array(clauses, pa.list_(_CLAUSE_TYPE)), np.array(totals, np.float64)

    def _symbols_of(self, vocabulary: pa.Array, cue_ids: np.ndarray) -> np.ndarray:
        """Return the symbol ID of each vocabulary word, with one row per language."""
        term_ids, offsets = _match_prefix_terms(vocabulary, self._terms)
        weights = np.minimum(
            sum_per_list(self._term_weights[term_ids], offsets), _MAX_WEIGHT
        )
        symbols = self._cue_symbols[:, cue_ids]
        return np.where(
            symbols > 0, symbols, np.rint(weights / _WEIGHT_STEP).astype(int)
        )

    def _languages(self, cue_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Detect each clause's language by cue count, breaking ties on the whole text's counts.

        A shared lexicon would be ambiguous: "du" refers to a person in German, but not in French.
        """
        votes = np.stack(
            [sum_per_list(in_lexicon[cue_ids], offsets) for in_lexicon in self._listed]
        )
        return (votes + votes.sum(axis=1, keepdims=True) / (votes.sum() + 1)).argmax(
            axis=0
        )


def _tokenise(texts: pa.Array) -> TokenisedTexts:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = split_words(texts, _TOKEN_TRANSLATION)
    return replace(words, vocabulary=pc.utf8_trim(words.vocabulary, "'"))


def _distinct_tokens(texts: pa.Array) -> TokenisedTexts:
    """Return each text's distinct tokens, so that repeating a word adds no extra evidence."""
    words = _tokenise(texts)
    ids, offsets = distinct_per_list(
        offsets_to_parent_indices(words.bounds), words.ids, len(texts)
    )
    return TokenisedTexts(ids, offsets, words.vocabulary)


def _match_prefix_terms(
    vocabulary: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the terms that each word starts with, and the per-word offsets."""
    vocabulary, terms = vocabulary.cast(pa.string()), terms.cast(pa.string())
    lengths = pc.utf8_length(vocabulary).to_numpy()

    def lookup_term_ids(candidates: pa.Array) -> np.ndarray:
        return pc.index_in(candidates, terms).fill_null(-1).to_numpy()

    matches = [lookup_term_ids(pc.binary_join_element_wise(vocabulary, "", " "))]
    for length in _STEM_LENGTHS:
        stem_ids = lookup_term_ids(pc.utf8_slice_codeunits(vocabulary, 0, length))
        matches.append(np.where(lengths >= length, stem_ids, -1))
    matches = np.stack(matches, axis=1)
    return matches[matches >= 0], lengths_to_offsets((matches >= 0).sum(axis=1))


def _find_candidate_terms(sample: Sample, clean_scale: float) -> pa.Table:
    """Find terms that occur repeatedly and mostly in toxic texts, with their ``clean`` counts.

    To avoid overgeneralising, a stem qualifies only if words in toxic texts diverge right after it.
    """
    word, term = col("word"), col("term")
    counts = count_words(sample.rows, col("label") == 1, _distinct_tokens)
    stems = [
        when(F.length(word) >= length, word.substr(1, length))
        for length in _STEM_LENGTHS
    ]
    terms = array_compact(array(concat(word, lit(" ")), *stems))
    next_char = when(col("marked") > 0, substring(word, F.length(term) + 1, 1))
    return (
        counts.where(word != END_OF_TEXT)
        .withColumn("term", explode(terms))
        .groupBy("term")
        .agg(
            F.sum("marked").alias("toxic"),
            (F.sum("other") * clean_scale).alias("clean"),
            (F.min(F.ascii(next_char)) != F.max(F.ascii(next_char))).alias("branches"),
        )
        .where(term.endswith(" ") | col("branches"))
        .where("toxic > 1 AND toxic >= clean")
        .toArrow()
        .sort_by("term")
    )


def _select_terms(
    toxic_tokens: TokenisedTexts, terms: pa.Array, clean_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms retained by a sparse fit of ``p = 1 - exp(-sum of weights)``.

    A text already explained by one term adds no weight to its other words. This excludes the
    harmless words of a heavily duplicated toxic text.
    """
    term_ids, offsets = _match_prefix_terms(toxic_tokens.vocabulary, terms)
    match_counts = np.diff(offsets)[toxic_tokens.ids]
    matched_term_ids = term_ids[concat_ranges(offsets[toxic_tokens.ids], match_counts)]
    text_ids = np.repeat(offsets_to_parent_indices(toxic_tokens.bounds), match_counts)
    weights = np.full(len(terms), 0.01)
    for _ in range(_FITTING_STEPS):
        totals = np.bincount(text_ids, weights[matched_term_ids]).clip(1e-6, 20)
        support = np.bincount(
            matched_term_ids, (1 / np.expm1(totals))[text_ids], len(terms)
        )
        weights *= (support / (clean_counts + _SPARSITY_PENALTY)).clip(0.1, 10) ** 0.2
    return weights >= _WEIGHT_STEP / 2


def _fit_calibration_curve(
    model: ToxicityModel, docs: DataFrame, sample_weights: Mapping
) -> ToxicityModel:
    """Fit a logistic regression of label on clause weight, regularised towards the untrained curve.

    Clause weights are grouped in Spark, then the intercept and slope are chosen by grid search.
    """
    weight = least(F.round("clause_weight", 1), lit(10 * _MAX_WEIGHT))
    groups = score_toxicity(docs, model).groupBy(weight, "label").count().collect()
    intercepts, slopes = np.meshgrid(np.linspace(-12, 2, 141), np.linspace(0.1, 8, 80))
    loss = _CALIBRATION_PRIOR * (
        (intercepts - model.intercept) ** 2 + (slopes - model.slope) ** 2
    )
    for weight, label, count in sorted(groups):
        log_odds = intercepts + slopes * weight
        loss += (
            count
            * sample_weights[label]
            * np.logaddexp(0, -log_odds if label else log_odds)
        )
    best = loss.argmin()
    return replace(
        model, intercept=float(intercepts.flat[best]), slope=float(slopes.flat[best])
    )
