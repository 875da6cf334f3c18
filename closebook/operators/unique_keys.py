"""Discover all minimal unique column combinations (minimal keys) of a table.

The *agree set* of two distinct rows is the set of columns in which they are equal, and no subset of
it can be a key. The minimal keys are thus the minimal sets not contained in any agree set, and a
few agree sets prune most of the lattice of column sets (Papenbrock and Naumann, 2017). The search
alternates between finding agree sets and refining candidate keys:

1. Adjacent rows in a sorted sample give the initial agree sets, and so the initial candidates.
2. A few nearly unique sets, the *probes*, are chosen so that each candidate contains one. They are
   tested on a subset of their values and replaced if they have many duplicates outside the sample.
3. Only rows that collide on a probe can invalidate a candidate. All rows' hashes are shuffled to
   find them, and a fixed-size Bloom filter avoids shuffling the other rows.
4. The colliding rows give further agree sets. Invalid candidates are extended by one column and
   validated against those rows only, until all candidates are valid.

Samples, filters and hashes only narrow the search, so the result is exact. A set is rejected on the
actual values of two rows, and accepted once all rows have been checked. Only column sets, the
sample's hashes and the Bloom filter are collected to the driver.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from itertools import accumulate
from operator import itemgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from closebook.functions.amounts import total
from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name
from closebook.session import materialise, stage

SAMPLE_ROWS = 10_000
FILTER_WORDS = 1 << 18

# A column set is a bitmask in which bit ``i`` represents column ``i``.
ColumnSet = int

_NEAR_UNIQUE_RATIO = 0.9
# Up to this many (row, probe) pairs, comparing them all is cheaper than finding collisions first.
_FEW_ROWS = 50_000


class KeySearchResult(NamedTuple):
    """A table's minimal keys, and a subset of its rows with every copy of each duplicate row."""

    keys: list[tuple[str, ...]]
    repeated: DataFrame


class _AgreeSetGroups(NamedTuple):
    """Summary of the row groups that are each equal on a probe and have the same agree set."""

    probe: ColumnSet
    agreement: ColumnSet
    differ: bool
    rows: int
    largest: int


def find_minimal_keys(
    rows: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> list[tuple[str, ...]]:
    """Return all minimal keys, shortest first, each with its columns in schema order.

    Duplicate rows count once. Comparisons are null-safe, and 0.0 equals -0.0. With fewer than two
    distinct rows, every column is a key. ``sample_rows`` does not affect the result.
    """
    return find_keys(rows, sample_rows).keys


def find_keys(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> KeySearchResult:
    """Find keys like :func:`find_minimal_keys`, also returning the duplicate rows encountered."""
    names = rows.columns
    table = _rename_by_position(rows)
    count, resolved_probes, duplicates_df = table.count(), set(), None
    keys, probes = _candidates_and_probes(table, count, sample_rows)
    while probes:
        should_prune = count * len(probes) > _FEW_ROWS
        hashed_df = (
            stage(_clashes(table, probes))
            if should_prune
            else _with_probe_hashes(table, probes)
        )
        if duplicates_df is None:
            # Duplicate rows collide on every probe, so any probe of the first pass finds them all.
            duplicates_df = (
                hashed_df.where("probe = 0").select(*table.columns).toDF(*names)
            )
        groups = _compare_probe_groups(hashed_df, probes, table.columns)
        keys = _refine_candidate_keys(
            {group.agreement for group in groups if group.differ}, keys, len(names)
        )
        # A two-row collision is fully described by its agree set, so it needs no further pass.
        large_groups = [group for group in groups if group.largest > 2]
        if should_prune:
            table = hashed_df.where("clashing > 2").select(*table.columns).distinct()
            count = sum(group.rows for group in large_groups)
        resolved_probes |= set(probes) - {
            group.probe for group in large_groups if group.differ
        }
        probes = sorted(
            key for key in keys if all(probe & ~key for probe in resolved_probes)
        )
    key_indices = sorted(
        (_column_indices(key) for key in keys), key=lambda key: (len(key), key)
    )
    return KeySearchResult(
        [tuple(names[i] for i in key) for key in key_indices], duplicates_df
    )


def describe_keys(
    rows: DataFrame,
    keys: Sequence[Sequence[str]],
    duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Return each ``key`` as an array, with ``null_key_rows``: distinct rows with a null in it.

    Rows are counted within their partitions and duplicates are then subtracted. Pass the
    ``repeated`` rows of :func:`find_keys` as ``duplicates_df`` to shuffle only those rows.
    """
    names = rows.columns
    table = _rename_by_position(rows)
    column_sets = [sum(1 << names.index(name) for name in key) for key in keys]
    null_flags = array(*(col(name).isNull() for name in table.columns)).alias("nulls")
    # Don't filter for rows with a null first: constraint propagation expands a predicate on n
    # aliased columns into 2^n variants, which exhausts driver memory regardless of the row count.
    row_counts_df = (
        (table if duplicates_df is None else _rename_by_position(duplicates_df))
        .groupBy(*table.columns)
        .count()
    )
    weighted_df = union_by_name(
        table.select(null_flags, lit(1).alias("count")),
        row_counts_df.select(null_flags, (1 - col("count")).alias("count")),
    )
    distinct_counts_df = weighted_df.groupBy("nulls").agg(F.sum("count").alias("count"))
    # An uncounted placeholder row keeps the keys in the result if no row has a null.
    null_patterns_df = union_by_name(
        distinct_counts_df, rows.sparkSession.range(1).drop("id")
    )
    has_null = array_contains(
        zip_with("nulls", "chosen", lambda is_null, in_key: is_null & in_key), True
    )
    return (
        _explode_probes(null_patterns_df, column_sets, len(names))
        .groupBy("probe")
        .agg(total("count", has_null).alias("null_key_rows"))
        .select(
            get(_literal_array(keys, "array<string>"), "probe").alias("key"),
            "null_key_rows",
        )
    )


def _refine_candidate_keys(
    agree_sets: Iterable[ColumnSet], keys: set[ColumnSet], width: int
) -> set[ColumnSet]:
    """Return the minimal supersets of ``keys`` that are not contained in any agree set."""
    for agree_set in sorted(agree_sets, key=int.bit_count, reverse=True):
        valid_keys = {key for key in keys if key & ~agree_set}
        differing_cols = [
            column for column in _singleton_sets(width) if column & ~agree_set
        ]
        extended_keys = {
            key | column for key in keys - valid_keys for column in differing_cols
        }
        keys = valid_keys | {
            new_key
            for new_key in extended_keys
            if all(key & ~new_key for key in valid_keys)
        }
    return keys


def _find_neighbour_agree_sets(sample_df: DataFrame) -> set[ColumnSet]:
    """Return the agree sets of adjacent rows, sorting by each rotation of the columns in turn."""
    hashes = array(*map(_hash, sample_df.columns))
    width = len(sample_df.columns)
    rotated = F.slice(concat(hashes, hashes), col("leading"), width)
    window = Window.partitionBy("leading").orderBy(rotated)
    row = struct(*sample_df.columns)
    rotations_df = sample_df.withColumn(
        "leading", explode(sequence(lit(1), lit(width)))
    )
    pairs_df = rotations_df.select(
        row.alias("one"), lead(row).over(window).alias("other")
    )
    agree_sets_df = (
        pairs_df.where("other IS NOT NULL")
        .select(_agree_set(sample_df.columns))
        .distinct()
    )
    return {int(bits, 2) for (bits,) in agree_sets_df.collect() if "0" in bits}


def _candidates_and_probes(
    table: DataFrame, count: int, sample_rows: int
) -> tuple[set[ColumnSet], list[ColumnSet]]:
    """Return the candidate keys and a few nearly unique probes, such that every key contains one.

    Each key's probe is built by adding its columns in descending order of cardinality. A probe that
    is nearly unique in the sample is then tested on all rows with a subset of its values, because
    the first rows of a table don't reveal values that recur every day.
    """
    width = len(table.columns)
    sample_df = table.limit(sample_rows)
    keys = _refine_candidate_keys(
        _find_neighbour_agree_sets(sample_df), _singleton_sets(width), width
    )
    uniqueness, sample_modulus, rejected_probes = (
        _make_uniqueness_estimator(sample_df),
        count // (sample_rows // 4 + 1),
        set(),
    )

    def propose_probe(key: ColumnSet) -> ColumnSet:
        columns = sorted(
            (1 << i for i in _column_indices(key)), key=uniqueness, reverse=True
        )
        prefixes = (
            prefix
            for prefix in accumulate(columns, or_)
            if all(prefix & ~probe for probe in rejected_probes)
        )
        return next(
            (prefix for prefix in prefixes if uniqueness(prefix) >= _NEAR_UNIQUE_RATIO),
            key,
        )

    probes = _greedy_set_cover(keys, map(propose_probe, keys))
    # On a small table, testing the probes costs more than using poor ones.
    while sample_modulus > 100:
        hash_sample_df = _with_probe_hashes(table, probes).where(
            col("tag") % sample_modulus == 0
        )
        conflicts = [
            group
            for group in _compare_probe_groups(hash_sample_df, probes, table.columns)
            if group.differ
        ]
        keys, duplicate_ratios = (
            _refine_candidate_keys(
                {group.agreement for group in conflicts}, keys, width
            ),
            Counter(),
        )
        for group in conflicts:
            duplicate_ratios[group.probe] += group.rows * sample_modulus / count
        failed_probes = {
            probe
            for probe, ratio in duplicate_ratios.items()
            if 1 - ratio < _NEAR_UNIQUE_RATIO
        }
        if not failed_probes:
            break
        rejected_probes |= failed_probes
        probes = _greedy_set_cover(keys, map(propose_probe, keys))
    return keys, _greedy_set_cover(keys, probes)


def _make_uniqueness_estimator(sample_df: DataFrame) -> Callable[[ColumnSet], float]:
    """Return a function giving a column set's ratio of distinct values to distinct sample rows."""
    hashes = {
        tuple(row) for row in sample_df.select(*map(_hash, sample_df.columns)).collect()
    }

    @cache
    def estimate_uniqueness(columns: ColumnSet) -> float:
        return len(set(map(itemgetter(*_column_indices(columns)), hashes))) / max(
            len(hashes), 1
        )

    return estimate_uniqueness


def _greedy_set_cover(
    keys: set[ColumnSet], subsets: Iterable[ColumnSet]
) -> list[ColumnSet]:
    """Repeatedly pick the subset contained in the most uncovered keys, until all are covered."""
    subsets, selected = sorted(set(subsets)), []
    while keys:
        selected.append(
            max(subsets, key=lambda subset: sum(not subset & ~key for key in keys))
        )
        keys = {key for key in keys if selected[-1] & ~key}
    return selected


def _clashes(table: DataFrame, probes: Sequence[ColumnSet]) -> DataFrame:
    """Return each row once per probe on which its hash collides, with group size ``clashing``.

    The number of duplicate hashes grows with the table and Spark underestimates it, so a merge
    hint prevents a broadcast join.
    """
    hashed_df = _with_probe_hashes(table, probes)
    counts_df = hashed_df.groupBy("tag").agg(F.count("*").alias("clashing"))
    collisions_df = materialise(counts_df.where("clashing > 1"))
    return lookup(
        _apply_bloom_filter(hashed_df, collisions_df),
        collisions_df.hint("merge"),
        ["tag"],
        "inner",
    )


def _apply_bloom_filter(rows: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``tag`` passes a Bloom filter of ``tags_df``, without shuffling them.

    Each tag sets three bits in one of ``FILTER_WORDS`` words. The false positive rate rises beyond
    a few million tags, but there are no false negatives.
    """
    word_index = pmod(shiftright("tag", 18), lit(FILTER_WORDS))
    bits = expr(
        " | ".join(f"shiftleft(1L, int(shiftright(tag, {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_df = tags_df.groupBy(word_index.alias("word")).agg(
        bit_or(bits).alias("marked")
    )
    joined_df = rows.withColumn("word", word_index).join(broadcast(bloom_df), "word")
    return joined_df.where(col("marked").bitwiseAND(bits) == bits).drop(
        "word", "marked"
    )


def _compare_probe_groups(
    hashed_df: DataFrame, probes: Sequence[ColumnSet], columns: Sequence[str]
) -> list[_AgreeSetGroups]:
    """Group by each probe's actual values and compare each group's minimum and maximum row."""
    masked_df = hashed_df.withColumn(
        "chosen", get(_column_masks(probes, len(columns)), "probe")
    )
    probe_values = [
        expr(f"if(chosen[{i}], {name}, NULL)") for i, name in enumerate(columns)
    ]
    row = struct(*columns)
    summaries = (
        masked_df.groupBy("tag", "probe", *probe_values)
        .agg(
            F.min(row).alias("one"),
            F.max(row).alias("other"),
            F.count("*").alias("size"),
        )
        .groupBy("probe", _agree_set(columns))
        .agg(F.sum("size"), F.max("size"))
        .collect()
    )
    return [
        _AgreeSetGroups(probes[n], int(bits, 2), "0" in bits, *sizes)
        for n, bits, *sizes in summaries
    ]


def _agree_set(columns: Sequence[str]) -> Column:
    """Return the agree set of the row structs ``one`` and ``other`` as a bit string."""
    digits = (
        f"if(one.{name} <=> other.{name}, '1', '0')" for name in reversed(columns)
    )
    return expr(f"concat({', '.join(digits)})").alias("agreement")


def _with_probe_hashes(rows: DataFrame, probes: Sequence[ColumnSet]) -> DataFrame:
    """Return each row once per ``probe``, with a hash of the probe and its values as ``tag``.

    The probe columns are hashed once and combined using bitmasks, which keeps the generated code
    small enough for the JVM to compile.
    """
    probe_cols = {rows.columns[i]: i for i in _column_indices(reduce(or_, probes))}
    masks = [
        {name: -(probe >> i & 1) for name, i in probe_cols.items()} for probe in probes
    ]
    fields = ", ".join(f"{name}: bigint" for name in probe_cols)
    combined_hash = " ^ ".join(f"(hash_{name} & mask.{name})" for name in probe_cols)
    return (
        rows.withColumns({f"hash_{name}": _hash(name) for name in probe_cols})
        .select(
            "*",
            posexplode(_literal_array(masks, f"struct<{fields}>")).alias(
                "probe", "mask"
            ),
        )
        .selectExpr(*rows.columns, "probe", f"xxhash64(probe, {combined_hash}) AS tag")
    )


def _explode_probes(
    rows: DataFrame, column_sets: Sequence[ColumnSet], width: int
) -> DataFrame:
    """Repeat each row per column set, adding its index as ``probe`` and its mask as ``chosen``."""
    return rows.select(
        "*", posexplode(_column_masks(column_sets, width)).alias("probe", "chosen")
    )


def _column_masks(column_sets: Sequence[ColumnSet], width: int) -> Column:
    flags = [
        [bool(column_set >> i & 1) for i in range(width)] for column_set in column_sets
    ]
    return _literal_array(flags, "array<boolean>")


def _literal_array(items: Sequence, item_type: str) -> Column:
    """Build an array literal from one JSON string, so its size doesn't grow the generated code."""
    return from_json(lit(json.dumps(items)), f"array<{item_type}>")


def _hash(name: str) -> Column:
    """Hash a column, seeded by its name so equal values in two columns don't cancel under XOR."""
    return xxhash64(xxhash64(lit(name)), name)


def _rename_by_position(rows: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ... to avoid collisions with temporary columns."""
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))


def _singleton_sets(width: int) -> set[ColumnSet]:
    return {1 << i for i in range(width)}


def _column_indices(columns: ColumnSet) -> list[int]:
    return [i for i in range(columns.bit_length()) if columns >> i & 1]
