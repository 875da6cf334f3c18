"""One-to-one matching of amounts: maximise the number of pairs, then minimise the total difference.

Amounts are one-dimensional, so the assignment problem can be solved without enumerating candidate
pairs (Karp and Li, 1975). Sweep the sorted amounts with a running balance, adding 1 for each left
amount and subtracting 1 for each right amount:

1. Amounts that move the balance between the same two adjacent values form a *level*, in which the
   sides alternate. Each level's unmatched amounts can be found independently by pairing neighbours.
2. At the end of an amount's tolerance range, the out-of-range amounts on its side may outnumber all
   amounts seen on the other side. That surplus identifies a level where no pair may cross this
   boundary.
3. These boundaries split a level into *runs*. An even-length run is fully matched. An odd-length
   run excludes the amount whose removal minimises the cost of matching the rest.
4. The remaining amounts are matched by rank: the nth left amount with the nth right amount.

Only sorts and running sums are needed, so a key may have any number of amounts, even duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    signum,
    struct,
    when,
)

from closebook.functions.amounts import (
    MONEY,
    add_money,
    negate_money,
    null_to_zero,
    multiply_money,
)
from closebook.operators.joins import flag_listed
from closebook.operators.numbering import with_row_position, with_preceding_aggregates
from closebook.operators.reshape import union_by_name
from closebook.session import materialise

_SIDES = ("left", "right")


def match_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    tolerance: Decimal,
) -> DataFrame:
    """Match rows one to one, returning ``keys`` and the ``left`` and ``right`` rows as structs.

    Two rows can match if their keys are equal (null-safe) and their ``amount_col`` differs by at
    most ``tolerance`` times the larger magnitude, exact to nine decimal places. Every input row,
    including each duplicate, appears once; unmatched rows have null on the other side. Null amounts
    never match. Ties between optimal matchings are broken deterministically. Both inputs are
    scanned twice.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("the tolerance must be at least 0 and below 1")

    def to_points(df: DataFrame, side: str) -> DataFrame:
        amount = col(amount_col).cast(MONEY)
        group_key = struct(*keys, signum(amount).alias("_sign")).alias("line")
        # Sort by descending magnitude so that the earlier of two amounts sets the tolerance.
        coordinate = least(amount, negate_money(amount)).alias("place")
        return df.select(group_key, coordinate, struct("*").alias(side))

    points = union_by_name(*map(to_points, (left, right), _SIDES))
    with_runs = materialise(
        _assign_runs(_levels(points.where("place IS NOT NULL"), tolerance))
    )
    flagged = materialise(
        flag_listed(with_runs, _select_unmatched(with_runs), ["along"], "is_left_out")
    )
    ranked = with_row_position(
        flagged.where("NOT is_left_out"), ["line", "is_left"], ["along"]
    )
    pairs = ranked.groupBy("line", "position").agg(
        *(F.max(side).alias(side) for side in _SIDES)
    )
    unmatched = union_by_name(
        flagged.where("is_left_out"), points.where("place IS NULL")
    )
    return union_by_name(pairs, unmatched).select(
        *(col("line")[key].alias(key) for key in keys), *_SIDES
    )


def _levels(points: DataFrame, tolerance: Decimal) -> DataFrame:
    """Emit an event per amount and tolerance boundary, with ``level`` and sweep order ``along``."""
    coordinate = col("place")
    is_left = col("is_left")
    is_end = col("is_end")
    events = (
        points.withColumn("is_left", col("left").isNotNull())
        .withColumn("is_end", explode(lit([False, True])))
        .withColumns({side: when(~is_end, col(side)) for side in _SIDES})
        .withColumn(
            "slack",
            when(is_end, multiply_money(negate_money(coordinate), tolerance)).otherwise(
                0
            ),
        )
        .withColumn("place", add_money(coordinate, "slack"))
        .drop("slack")
    )
    event_types = {
        "lefts": is_left & ~is_end,
        "rights": ~is_left & ~is_end,
        "left_ends": is_left & is_end,
        "right_ends": ~is_left & is_end,
    }
    count_aggs = {
        name: (F.sum, condition.cast("long")) for name, condition in event_types.items()
    }
    with_counts = with_preceding_aggregates(
        events, ["line"], ["place", "is_end", "is_left", *_SIDES], **count_aggs
    )
    left_count = when(event_types["left_ends"], col("left_ends")).otherwise(
        col("lefts")
    )
    right_count = when(event_types["right_ends"], col("right_ends")).otherwise(
        col("rights")
    )
    level = null_to_zero(left_count) + is_left.cast("long") - null_to_zero(right_count)
    return with_counts.select(
        *events.columns, level.alias("level"), col("sequence").alias("along")
    )


def _assign_runs(events: DataFrame) -> DataFrame:
    """Add each amount's ``run`` and the cost ``saving`` from excluding it, up to a constant.

    Pairs before and after the excluded amount have opposite left/right order, so a run's cost can
    be derived from the alternating sum of the preceding coordinates.
    """
    coordinate = col("place")
    is_left = col("is_left")
    is_end = col("is_end")
    signed_coordinate = when(
        ~is_end, when(is_left, coordinate).otherwise(negate_money(coordinate))
    )
    run_aggs = {
        "run": (F.sum, is_end.cast("long")),
        "before": (F.sum, signed_coordinate),
    }
    with_sums = with_preceding_aggregates(
        materialise(events), ["line", "level"], ["along"], **run_aggs
    ).where(~is_end)
    prefix_sum = null_to_zero(
        when(is_left, col("before")).otherwise(negate_money("before"))
    )
    saving = add_money(add_money(prefix_sum, coordinate), prefix_sum)
    return with_sums.select(
        *events.columns, null_to_zero("run").alias("run"), saving.alias("saving")
    )


def _select_unmatched(with_runs: DataFrame) -> DataFrame:
    """Select the majority-side amount with the highest saving from each odd-length run."""
    is_left = col("is_left")
    candidate = struct("saving", "along")
    surplus = count_if(is_left) - count_if(~is_left)
    best_left, best_right = (
        F.max(when(side, candidate)) for side in (is_left, ~is_left)
    )
    best = when(surplus > 0, best_left).when(surplus < 0, best_right)
    best_per_run = with_runs.groupBy("line", "level", "run").agg(
        best["along"].alias("along")
    )
    return best_per_run.where("along IS NOT NULL")
