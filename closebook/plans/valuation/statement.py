"""The net asset value (NAV) statement and attribution of its day-over-day change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    date_add,
    date_sub,
    explode,
    lit,
)

from closebook.functions.amounts import (
    add_money,
    null_to_zero,
    deterministic_sum,
    total,
)
from closebook.operators.reshape import union_by_name
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import book_entries
from closebook.plans.valuation.marks import with_mark
from closebook.plans.valuation.strategies import (
    compute_account_values,
    previous_value,
    filter_strategy_accounts,
    compute_strategy_values,
)
from closebook.session import materialise
from closebook.sources.books import Books

TOTAL = "total"
ACCOUNT_SECTIONS = ("exchange", "other", "loan")
ASSET_SECTIONS = ("exchange", "broker", "bank", "other", "fixed")
LINE_SECTIONS = (*ASSET_SECTIONS, "loan", "strategy")

# Maps each total to the sections it sums, in display order.
TOTALS = {
    "exchange": ("exchange",),
    "broker": ("broker",),
    "bank": ("bank",),
    "assets": ASSET_SECTIONS,
    "loan": ("loan",),
    "strategy": ("strategy",),
    "net_assets": LINE_SECTIONS,
}


def build_nav_statement(holdings: Holdings) -> DataFrame:
    """Return one row per report day, ``section`` and ``label``, with the day-over-day change.

    Each amount is replicated for every total it contributes to, so a single aggregation produces
    both the line items and the totals without recomputation.
    """
    days_df = holdings.calendar.to_frame(holdings.books.spark)
    accounts_df = materialise(compute_account_values(holdings))
    amounts_df = union_by_name(
        accounts_df.where(col("nav_section").isin(*ACCOUNT_SECTIONS)).selectExpr(
            "report_day",
            "nav_section AS section",
            "account AS label",
            "line_no",
            "value",
        ),
        holdings.cash_lines,
        compute_strategy_values(
            filter_strategy_accounts(accounts_df), holdings
        ).selectExpr(
            "report_day", "'strategy' AS section", "strategy AS label", "net AS value"
        ),
    )
    cases = " ".join(
        f"WHEN '{section}' THEN array({_total_lines_sql(section)})"
        for section in LINE_SECTIONS
    )
    target_lines = (
        f"array_append(CASE section {cases} END, struct(section, label, line_no))"
    )
    exploded_df = amounts_df.selectExpr(
        "report_day", f"inline({target_lines})", "value"
    )
    fixed_line = "struct('fixed' AS section, 'FIXED' AS label, bigint(NULL) AS line_no)"
    required_lines_df = days_df.selectExpr(
        "report_day", f"inline(array({fixed_line}, {_total_lines_sql()}))"
    )

    prev_value = previous_value("value", ["section", "label"], holdings.calendar)
    return (
        union_by_name(exploded_df, required_lines_df)
        .groupBy("report_day", "section", "label", "line_no")
        .agg(deterministic_sum("value").alias("value"))
        .withColumn("previous_value", prev_value)
        .withColumn("delta", col("value") - col("previous_value"))
    )


def print_order() -> list[Column]:
    """Return the sort keys for a day's lines: section, ``line_no`` (nulls last), then label."""
    section_index = array_position(lit([*LINE_SECTIONS, TOTAL]), col("section"))
    return [section_index, col("line_no").asc_nulls_last(), col("label")]


def compute_change_attribution(holdings: Holdings) -> DataFrame:
    """Split each account's day-over-day change in value into price and holding effects.

    The price effect revalues yesterday's holdings; the holding effect values the change in
    holdings at today's marks. The two sum to the total change.
    """
    calendar = holdings.calendar
    is_today = col("date_utc") == col("report_day")
    quantities_df = (
        book_entries(holdings.books, holdings.period)
        .withColumn("report_day", explode(array("date_utc", date_add("date_utc", 1))))
        .withColumn("day_before", date_sub("report_day", 1))
        .where(calendar.count_between("day_before", "report_day") == 2)
        .groupBy("report_day", "day_before", "account", "currency")
        .agg(
            total("balance", is_today).alias("now"),
            total("balance", ~is_today).alias("before"),
        )
    )
    priced_df = with_mark(quantities_df, holdings.marks, "report_day")
    priced_df = with_mark(priced_df, holdings.marks, "day_before", to="mark_before")

    quantity = col("now")
    prev_quantity = col("before")
    mark = null_to_zero("mark")
    prev_mark = null_to_zero("mark_before")
    return priced_df.groupBy("report_day", "account").agg(
        F.sum(prev_quantity * prev_mark).alias("previous_value"),
        F.sum(quantity * mark).alias("value"),
        F.sum(prev_quantity * (mark - prev_mark)).alias("price_effect"),
        F.sum(add_money(quantity, -prev_quantity) * mark).alias("holding_effect"),
    )


def _total_lines_sql(section: str | None = None) -> str:
    """Build SQL structs for the totals that include ``section``, or for all totals if omitted."""
    return ", ".join(
        f"struct('{TOTAL}' AS section, '{label}' AS label, {line_no}L AS line_no)"
        for line_no, (label, sections) in enumerate(TOTALS.items(), start=1)
        if section is None or section in sections
    )


def nav_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily change in value, split into price and holding effects."""
    return compute_change_attribution(Holdings(Books(spark, data_dir)))
