"""Zero-rate curves bootstrapped from deposit and par bond yields.

Time ``t`` is days since the anchor date / 360 and ``z`` the continuously compounded zero rate. A
curve is an array of nodes, one per maturity, with ``t``, ``z`` and the preceding segment's ``slope``.
Each curve is one row holding one file's points, so curves are solved in parallel in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    ln,
    posexplode_outer,
    raise_error,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from closebook.functions import ColumnOrName, as_column
from closebook.operators.business_days import BusinessDays
from closebook.operators.picks import last_per_key
from closebook.plans.inbox.curve_points import DEPOSIT, parse_curve_points
from closebook.sources.books import read_table

DAYS_PER_YEAR = 360.0
DAYS_PER_MONTH = DAYS_PER_YEAR / 12
COUPON_MONTHS = 6
MAX_NEWTON_STEPS = 60
PRICE_TOLERANCE = 1e-11

_NODES_TYPE = "array<struct<t: double, z: double, slope: double>>"


def zero_curves(
    points: DataFrame, months: int = 360, market: BusinessDays | None = None
) -> DataFrame:
    """Bootstrap each curve's annually compounded ``zero_rate`` for every ``tenor_month`` from 0.

    Points are processed in maturity order, and each adds the node that prices it exactly at par.
    A curve produces no rows if any of its points has no solution. If a solution exists but the
    solver does not converge, the job fails.

    With a ``market`` calendar, payments due on non-business days roll to the next business day and
    accrue interest until then. Points that roll to the same maturity are deduplicated, keeping the
    one with the latest unadjusted maturity date.
    """
    adjust_date = market.roll if market else as_column
    points = points.withColumn("t", _year_fraction(adjust_date("maturity_date")))
    if market:
        points = last_per_key(points, ["curve", "anchor_date", "t"], ["maturity_date"])
    sorted_points = sort_array(collect_list(struct("t", "flows")))
    curves = (
        points.select(
            "curve", "anchor_date", "t", _cash_flows(adjust_date).alias("flows")
        )
        .groupBy("curve", "anchor_date")
        .agg(
            aggregate(sorted_points, array().cast(_NODES_TYPE), _bootstrap_node).alias(
                "nodes"
            )
        )
    )
    return _expand_to_monthly_grid(curves, months)


def _expand_to_monthly_grid(curves: DataFrame, months: int) -> DataFrame:
    """Explode each node into the months since the previous node; the last extends to ``months``."""

    def node_month(node: Column) -> Column:
        return floor(rint(node["t"] * DAYS_PER_YEAR) / DAYS_PER_MONTH).cast("int")

    node, node_index, first_month, last_month = map(
        col, ("node", "place", "first", "last")
    )
    segment_end = when(node_index < size("nodes") - 1, node_month(node))
    zero_rate = expm1(_interpolate_zero_rate(node, col("tenor_month") / 12))
    return (
        curves.select("*", posexplode_outer("nodes").alias("place", "node"))
        .withColumn(
            "first", coalesce(node_month(get("nodes", node_index - 1)) + 1, lit(0))
        )
        .withColumn("last", least(segment_end, lit(months)))
        .where(node.isNotNull() & (first_month <= last_month))
        .withColumn("tenor_month", explode(sequence(first_month, last_month)))
        .select("curve", "anchor_date", "tenor_month", zero_rate.alias("zero_rate"))
    )


def _year_fraction(day: Column) -> Column:
    return datediff(day, "anchor_date") / DAYS_PER_YEAR


def _cash_flows(adjust_date: Callable[[ColumnOrName], Column]) -> Column:
    """Build a point's ``(t, amount)`` cash flows per unit notional. Deposits pay only at maturity."""
    anchor = col("anchor_date")
    maturity = adjust_date("maturity_date")
    rate = col("rate")

    def build_cash_flow(start: Column, end: Column) -> Column:
        interest = rate * datediff(end, start) / DAYS_PER_YEAR
        amount = interest + ((start < end) & (end == maturity)).cast("double")
        return struct(_year_fraction(end).alias("t"), amount.alias("amount"))

    def coupon_date(periods_back: Column) -> Column:
        due_date = add_months("maturity_date", -COUPON_MONTHS * periods_back)
        return greatest(adjust_date(due_date), anchor)

    max_periods = (_year_fraction(maturity) * 12 / COUPON_MONTHS).cast("int")
    coupons = transform(
        sequence(lit(0), max_periods),
        lambda n: build_cash_flow(coupon_date(n + 1), coupon_date(n)),
    )
    bond_flows = F.filter(coupons, lambda coupon: coupon["t"] > 0)
    return when(
        col("point_type") == DEPOSIT, array(build_cash_flow(anchor, maturity))
    ).otherwise(bond_flows)


def _interpolate_zero_rate(node: Column, t: Column) -> Column:
    """Interpolate ``z`` linearly up to a node, or extrapolate past it at a constant forward rate."""
    return node["z"] + node["slope"] * (t - node["t"]) * node["t"] / greatest(
        t, node["t"]
    )


def _present_value(nodes: Column, flow: Column) -> Column:
    t = flow["t"]
    return aggregate(
        nodes,
        get(nodes, 0),
        lambda acc, node: when(acc["t"] < t, node).otherwise(acc),
        lambda next_node: flow["amount"]
        * exp(-_interpolate_zero_rate(next_node, t) * t),
    )


def _bootstrap_node(nodes: Column, point: Column) -> Column:
    """Append a node at the point's maturity; return null if any point so far has no solution.

    Cash flows up to the last node have a known present value. The log discount factor of a later
    flow is linear in the new node's ``z``, so the point's value minus par is a sum of
    ``scale * exp(-weight * z)`` terms. Ordered by weight, the terms change sign at most once, so a
    root exists if and only if there is a sign change.
    """
    last_node = try_element_at(nodes, lit(-1))
    last_t = coalesce(last_node["t"], lit(0.0))

    def build_term(flow: Column) -> Column:
        fraction = coalesce(
            (flow["t"] - last_node["t"]) / (point["t"] - last_node["t"]), lit(1.0)
        )
        z_offset = coalesce((1 - fraction) * last_node["z"], lit(0.0))
        return _term_struct(
            flow["amount"] * exp(-z_offset * flow["t"]), fraction * flow["t"]
        )

    def append_node(z: Column) -> Column:
        slope = coalesce((z - last_node["z"]) / (point["t"] - last_node["t"]), lit(0.0))
        node = struct(point["t"].alias("t"), z.alias("z"), slope.alias("slope"))
        return array_append(nodes, node)

    known_pv_minus_par = aggregate(
        F.filter(point["flows"], lambda flow: flow["t"] <= last_t),
        lit(-1.0),
        lambda acc, flow: acc + _present_value(nodes, flow),
    )
    remaining_flows = F.filter(point["flows"], lambda flow: flow["t"] > last_t)
    terms = array_append(
        transform(remaining_flows, build_term),
        _term_struct(known_pv_minus_par, lit(0.0)),
    )
    initial_guess = coalesce(last_node["z"], lit(0.0))

    def finalize(state: Column) -> Column:
        scales = state["terms"]["scale"]
        has_root = (array_min(scales) < 0) & (array_max(scales) > 0) & nodes.isNotNull()
        error_message = format_string(
            "the zero rate at %.4f years did not converge", point["t"]
        )
        extended_nodes = when(state["solved"], append_node(state["z"]))
        return extended_nodes.when(has_root, raise_error(error_message))

    return aggregate(
        sequence(lit(1), lit(MAX_NEWTON_STEPS)),
        struct(
            terms.alias("terms"), initial_guess.alias("z"), lit(False).alias("solved")
        ),
        lambda state, _: when(state["solved"], state).otherwise(_newton_step(state)),
        finalize,
    )


def _term_struct(scale: Column, weight: Column) -> Column:
    return struct(scale.alias("scale"), weight.alias("weight"))


def _newton_step(state: Column) -> Column:
    """Run one Newton iteration towards the ``z`` at which the terms sum to 0.

    The equation solved is ``ln(inflows / outflows) = 0``. It is nearly linear in ``z``, so the
    solver converges in a few steps from any initial guess, even with negative coupons.
    """
    z = state["z"]

    def accumulate_term(sums: Column, term: Column) -> Column:
        abs_pv = F.abs(term["scale"]) * exp(-term["weight"] * z)
        weighted_pv = abs_pv * term["weight"]
        with_inflow = array(sums[0] + abs_pv, sums[1] + weighted_pv, sums[2], sums[3])
        with_outflow = array(sums[0], sums[1], sums[2] + abs_pv, sums[3] + weighted_pv)
        return when(term["scale"] > 0, with_inflow).otherwise(with_outflow)

    def update_state(sums: Column) -> Column:
        inflows, weighted_in, outflows, weighted_out = (sums[i] for i in range(4))
        residual = ln(try_divide(inflows, outflows))
        duration = try_divide(weighted_in, inflows) - try_divide(weighted_out, outflows)
        return struct(
            state["terms"].alias("terms"),
            (z + try_divide(residual, duration)).alias("z"),
            coalesce(F.abs(residual) < PRICE_TOLERANCE, lit(False)).alias("solved"),
        )

    return aggregate(
        state["terms"], array_repeat(lit(0.0), 4), accumulate_term, update_state
    )


def zero_curve_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a monthly zero-rate curve out to 30 years for each yield file."""
    return zero_curves(parse_curve_points(read_table(spark, data_dir, "inbox_files")))
