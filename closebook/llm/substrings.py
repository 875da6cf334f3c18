"""Deduplicate substrings across a corpus using relative Lempel-Ziv parsing.

The corpus serves as its own reference, split into blocks small enough for one task to index.
Parsing all text against all blocks would be quadratic and mostly wasted, so seeds select the
candidates:

1. Windows whose short seed is unique cannot have duplicates and are pruned. The remaining text is
   split into *passages* of bounded length.
2. Each passage is routed to its candidate blocks and parsed against them: for each window that may
   occur earlier, one block containing a candidate occurrence.

Parsing compares the actual words, so hash collisions never cause text to be removed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closebook.functions import evaluate_once
from closebook.llm.lempel_ziv import ReferenceIndex
from closebook.llm.seeds import POSITION_COLUMNS, link_seeds
from closebook.llm.words import (
    CASE_PRESERVING_TRANSLATION,
    WORD_PATTERN,
    bucket_count,
    split_words,
    sanitize_text,
)
from closebook.operators.joins import lookup
from closebook.session import stage

# Texts are split into cells of this many words. A passage covers the windows starting in one cell.
CELL_WORDS = 256

_TEXT = ["doc", "version"]
_PASSAGE = ["doc", "version", "cell"]
_FACTOR_COLUMNS = ("doc", "version", "start", "stop", "source_doc", "source_start")
_PADDED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+"


def find_repeated_factors(
    docs: DataFrame, window: int = 20, routes_per_block: int = 512
) -> DataFrame:
    """Find repeated spans of at least ``window`` words, each with one earlier occurrence.

    Words ``start`` to ``stop`` of ``doc`` also occur at ``source_start`` in ``source_doc``.
    ``version`` is a hash that distinguishes texts with the same id. Factors may overlap; together
    they cover every repeated window. Which earlier occurrence is reported is unspecified.
    ``routes_per_block`` controls how much a task indexes at once and does not affect coverage.
    """
    if not 0 < window <= CELL_WORDS:
        raise ValueError(f"a window has from 1 to {CELL_WORDS} words")
    texts = docs.select(*_doc_key_columns(), sanitize_text().alias("text"))
    passages = stage(_find_shared_passages(texts, window))
    source = struct("source_doc", "source_version", _cell_index(col("source_start")))
    routes = stage(
        link_seeds(passages, window, window)
        .groupBy(*_TEXT, _cell_index(col("start")), source.alias("source"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    routes = assign_route_blocks(routes, routes_per_block)

    sources = routes.select("source.*", "block").distinct().toDF(*_PASSAGE, "block")
    references = passages.join(sources, _PASSAGE).withColumn("is_parsed", lit(False))
    first, last = col("first"), col("last")
    target_words = F.slice(
        split("text", " "), first - col("start") + 1, last - first + window
    )
    targets = passages.join(routes, _PASSAGE).withColumns(
        {"start": first, "text": array_join(target_words, " "), "is_parsed": lit(True)}
    )

    def parse_block(block: pa.Table) -> pa.Table:
        factors = np.array(list(_factorize_block(block, window)), np.int64).reshape(
            -1, len(_FACTOR_COLUMNS)
        )
        return pa.table(dict(zip(_FACTOR_COLUMNS, factors.T)))

    combined_df = references.unionByName(targets.select(references.columns))
    return combined_df.groupBy("block").applyInArrow(
        parse_block, ", ".join(f"{n} long" for n in _FACTOR_COLUMNS)
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every window of words that also occurs earlier from ``text``, keeping all rows.

    Occurrences are ordered by ``doc_id``, then by start position in the input text. Words are
    matched exactly and removed along with their trailing whitespace. ``spans`` lists the removed
    word ranges as ``start`` and ``stop``, and ``n_removed`` is the number of words removed.

    Null, blank and short texts are unchanged, and long texts are searched in full. Null ids sort
    last. Different texts with the same id are ordered by hash, while duplicate rows are treated as
    one document and get the same result. Empty input yields empty output.
    """
    spans = stage(_merge_spans(find_repeated_factors(docs, window)))
    # Reuse an output column name for the join key so it cannot overwrite another input column.
    keyed_df = docs.drop("spans").withColumn("n_removed", struct(*_doc_key_columns()))
    joined_df = lookup(
        keyed_df,
        spans.select(struct(*_TEXT).alias("n_removed"), "spans"),
        ["n_removed"],
    )
    spans = coalesce("spans", array())
    num_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["stop"] - span["start"]
    )
    cleaned_text = when(col("spans").isNull(), col("text")).otherwise(
        _remove_spans(spans)
    )
    return joined_df.withColumns(
        {"text": cleaned_text, "n_removed": num_removed, "spans": spans}
    )


def assign_route_blocks(routes: DataFrame, per_block: int) -> DataFrame:
    """Assign each passage-to-``source`` route a ``block``, with about ``per_block`` routes each.

    Routes with the same source are co-located so the source is indexed only once. Sources with too
    many routes for one block are salted, and the source is replicated to each salt's block.
    """
    num_blocks = bucket_count(routes.sparkSession, routes.count(), per_block)
    num_salts = ceil(count("*") / per_block).alias("parts")
    skewed_sources = stage(routes.groupBy("source").agg(num_salts).where("parts > 1"))
    salt = pmod(xxhash64(*_PASSAGE), coalesce("parts", lit(1)))
    block = pmod(xxhash64("source", salt), lit(num_blocks))
    return (
        lookup(routes, skewed_sources, ["source"])
        .withColumn("block", block)
        .drop("parts")
    )


def _doc_key_columns() -> list[Column]:
    doc = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc.alias("doc"), xxhash64("text", col("doc_id").isNull()).alias("version")]


def _cell_index(start: Column) -> Column:
    return floor(start / CELL_WORDS).cast("int").alias("cell")


def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """For each text and cell, return the passage spanning all windows with a non-unique seed."""
    seed_length = max(1, window * 2 // 5)
    full_texts = texts.withColumns({"version": lit(0).cast("long"), "start": lit(0)})
    seed_positions = link_seeds(full_texts, seed_length, window).selectExpr(
        "stack(2, doc, start, source_doc, source_start) AS (doc, last)"
    )
    last = col("last")
    cell_start = col("cell") * CELL_WORDS
    first = greatest(last - (window - seed_length), lit(0))
    spans = (
        seed_positions.withColumn(
            "cell", explode(sequence(_cell_index(first), _cell_index(last)))
        )
        .groupBy("doc", "cell")
        .agg(
            greatest(F.min(first), cell_start).alias("start"),
            (least(F.max(last), cell_start + CELL_WORDS - 1) + window).alias("stop"),
        )
        .groupBy("doc")
        .agg(collect_list(struct("cell", "start", "stop")).alias("marks"))
    )

    def with_text(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["stop"] - span["start"])
        return span.withField("text", array_join(words, " ")).dropFields("stop")

    all_words = evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    joined_df = lookup(texts, stage(spans), ["doc"], "inner").withColumn(
        "words", all_words
    )
    return joined_df.select(*_TEXT, inline(transform("marks", with_text))).distinct()


def _factorize_block(block: pa.Table, window: int) -> Iterator[tuple[int, ...]]:
    """Index a block's reference passages in corpus order and factorise its targets against them."""
    block = block.sort_by(
        [(name, "ascending") for name in ("is_parsed", *POSITION_COLUMNS)]
    )
    words = split_words(block["text"].combine_chunks(), CASE_PRESERVING_TRANSLATION)
    passage_keys = list(zip(*(block[name].to_pylist() for name in _PASSAGE)))
    starts = block["start"].to_pylist()
    num_refs = block["is_parsed"].to_pylist().count(False)
    # Append a sentinel id to each passage so factors cannot cross passage boundaries.
    reference = ReferenceIndex(
        np.insert(
            words.ids[: words.bounds[num_refs]], words.bounds[1 : num_refs + 1], -1
        ).tolist()
    )
    offsets = (words.bounds[: num_refs + 1] + np.arange(num_refs + 1)).tolist()

    def make_search_limit(row: int) -> Callable[[int], int]:
        """Return a function giving the length of the reference prefix before each target word."""
        ref_row = bisect_left(passage_keys, passage_keys[row], hi=num_refs)
        if ref_row < num_refs and passage_keys[ref_row] == passage_keys[row]:
            return (
                lambda position: offsets[ref_row]
                + starts[row]
                - starts[ref_row]
                + position
            )
        return lambda _: offsets[ref_row]

    for row in range(num_refs, len(block)):
        ids = words.ids[words.bounds[row] : words.bounds[row + 1]].tolist()
        for start, stop, source in reference.long_factors(
            ids, window, make_search_limit(row)
        ):
            source_row = bisect_left(offsets, source + 1) - 1
            origin = (
                passage_keys[source_row][0],
                starts[source_row] + source - offsets[source_row],
            )
            yield *passage_keys[row][:2], starts[row] + start, starts[
                row
            ] + stop, *origin


def _merge_spans(factors: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent factors into sorted ``spans``."""
    window_spec = Window.partitionBy(*_TEXT).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return (
        factors.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy(*_TEXT, "number")
        .agg(span.cast("struct<start: int, stop: int>").alias("span"))
        .groupBy(*_TEXT)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(spans: Column) -> Column:
    """Return the text with the given word spans removed."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return array_join(flatten(segments), "")

    return transform(
        array(regexp_extract_all("text", lit(_PADDED_WORD_PATTERN), 0)),
        join_remaining_words,
    )[0]
