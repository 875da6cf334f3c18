"""Daily USD marks per currency, and mark-to-market valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, upper

from closebook.functions.amounts import null_to_zero, normalize_negative_zero
from closebook.operators.joins import broadcast_lookup
from closebook.operators.picks import first_per_key
from closebook.period import ALL_DAYS, Period
from closebook.sources.books import Books, select_rules


def mark_table(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Select one ``mark`` and ``source`` per ``mark_date`` and upper-cased ``currency``.

    Aggregator prices take precedence over desk prices, with ties going to the earliest loaded row.
    Unrelated coins share tickers at the aggregator, so its unnamed and denylisted coins are
    excluded. A mark alias uses its target's mark instead of its own on days the target has one.
    """
    prices_df = books.daily_marks.where(period.includes("mark_date")).where(
        "source = 'desk' OR (source = 'aggregator' AND name IS NOT NULL)"
    )
    denylist_df = select_rules(books.report_rules, "denied_name")
    aliases_df = select_rules(books.report_rules, "mark_alias", "target")
    aliases_df = aliases_df.selectExpr("upper(name) AS alias", "upper(target) AS coin")
    candidates_df = (
        broadcast_lookup(
            prices_df, denylist_df, ["name"], "left_anti", expr("source = 'aggregator'")
        )
        .withColumn("coin", upper("symbol"))
        .transform(broadcast_lookup, aliases_df, ["coin"])
        .selectExpr(
            "mark_date",
            "stack(2, alias, false, coin, true) AS (currency, is_own)",
            "source",
            "mark_id",
            "price",
        )
        .where("currency IS NOT NULL")
    )
    priority_order = ["is_own", expr("source = 'desk'"), "mark_id"]
    deduped_df = first_per_key(candidates_df, ["mark_date", "currency"], priority_order)
    return deduped_df.selectExpr(
        "mark_date", "currency", "coalesce(price, 0) AS mark", "source"
    )


def with_mark(
    df: DataFrame,
    marks: DataFrame,
    day: str,
    currency: str = "currency",
    to: str = "mark",
) -> DataFrame:
    """Add the mark for each row's day and currency as column ``to``, or null if there is none."""
    prices_df = marks.selectExpr("mark_date", "currency", "mark").toDF(
        day, currency, to
    )
    return broadcast_lookup(df, prices_df, [day, currency])


def value_at_marks(balances: DataFrame, marks: DataFrame, day: str) -> DataFrame:
    """Add ``notional``: the ``balance`` in USD, or 0 if its ``currency`` has no mark that day."""
    notional = normalize_negative_zero(col("balance") * null_to_zero("mark"))
    return with_mark(balances, marks, day).withColumn("notional", notional).drop("mark")


def daily_mark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily USD price of every currency, where available."""
    return mark_table(Books(spark, data_dir))
