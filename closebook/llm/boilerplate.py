"""Boilerplate removal: detect and drop lines that appear on many different sites.

Raw line frequency is a poor signal, because one site can repeat its own text any number of times.
Detection uses the number of distinct sites instead. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from closebook.operators.joins import keep_listed, lookup
from closebook.session import materialise

# HyperLogLog's relative standard error is this constant divided by sqrt(number of registers).
_HLL_ERROR = 1.04
_DOUBTFUL_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 8,
    lg_registers: int = 10,
    min_texts: int | None = None,
) -> DataFrame:
    """Return ``line_hash`` and ``sites`` for every line found on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of the sites per line and the aggregation merges them, so
    even a line found on every site shuffles only one small row per task. Lines whose estimate is
    within six standard errors of the threshold are recounted exactly and flagged as ``exact``.

    If ``min_texts`` is set, a line also qualifies when it appears on at least two sites and in at
    least that many distinct texts, counted exactly. This catches boilerplate shared by only a few
    sites without flagging mirrored documents.

    Texts are split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines
    are never boilerplate. Rows with a null ``site_col`` are ignored, and duplicate rows have no
    effect. Texts and lines are never truncated. Empty input returns an empty result.
    """
    lines = docs.where(col(site_col).isNotNull()).select(
        xxhash64(site_col).alias("site"), "text"
    )
    if min_texts is not None:
        lines = lines.withColumn("text_hash", xxhash64("text"))
    lines = materialise(_explode_line_hashes(lines).drop("position"))
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", lg_registers))
    error_margin = max(
        1, min_sites * _DOUBTFUL_ERRORS * _HLL_ERROR / 2 ** (lg_registers / 2)
    )
    site_count = count_distinct("site")
    min_estimate = min_sites - error_margin
    is_boilerplate = site_count >= min_sites
    if min_texts is not None:
        min_estimate = min(min_estimate, 2)
        is_boilerplate |= (site_count >= 2) & (count_distinct("text_hash") >= min_texts)
    candidates = lines.groupBy("line_hash").agg(approx_site_count.alias("sites"))
    candidates = materialise(candidates.where(col("sites") >= min_estimate))

    is_confident = col("sites") > min_sites + error_margin
    recounted = (
        keep_listed(lines, candidates.where(~is_confident), ["line_hash"])
        .groupBy("line_hash")
        .agg(site_count.alias("sites"), is_boilerplate.alias("is_spread"))
        .where("is_spread")
        .drop("is_spread")
    )
    confident = candidates.where(is_confident).withColumn("exact", lit(False))
    return confident.unionByName(recounted.withColumn("exact", lit(True)))


def remove_lines(docs: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Remove boilerplate lines from each ``text``, and add ``n_lines`` and ``n_removed``.

    ``boilerplate`` is the output of :func:`find_boilerplate_lines`. Other lines are unchanged and
    no rows are dropped: a text that is entirely boilerplate becomes empty. A null text stays null
    and has zero lines. Null and duplicate ids are supported.
    """
    doc_hash = xxhash64("doc_id", "text").alias("identity")
    removals = (
        keep_listed(
            _explode_line_hashes(docs.select("doc_id", doc_hash, "text")),
            boilerplate,
            ["line_hash"],
        )
        .groupBy("doc_id", "identity")
        .agg(collect_set("position").alias("removed"))
    )
    df = docs.select("doc_id", doc_hash, struct("*").alias("doc"))
    df = lookup(df, removals, ["doc_id", "identity"], nulls_match=True).select(
        "doc",
        split("doc.text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    lines = col("lines")
    retained_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed"
    )
    cleaned = (
        col("doc")
        .withField(
            "text",
            array_join(transform(retained_positions, lambda i: get(lines, i)), "\n"),
        )
        .withField("n_lines", coalesce(array_size(lines), lit(0)).cast("long"))
        .withField("n_removed", array_size("removed").cast("long"))
    )
    return df.select(cleaned.alias("doc")).select("doc.*")


def _explode_line_hashes(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``position`` and ``line_hash``, one row per non-blank line."""
    lines = df.select("*", posexplode(split("text", "\n")).alias("position", "line"))
    lines = lines.where(_trim_whitespace("line") != "")
    return lines.withColumn("line_hash", xxhash64(_trim_whitespace("line"))).drop(
        "text", "line"
    )


def _trim_whitespace(column: str) -> Column:
    return btrim(column, lit(" \t\r\f\v"))
