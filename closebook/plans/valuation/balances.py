"""Consolidated summary of reported balances and its breakdown by currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, grouping, lit, when

from closebook.functions.accounts import MARGIN_LOAN, account_prefix
from closebook.functions.amounts import deterministic_sum
from closebook.functions.text import null_to_empty
from closebook.functions.times import day_end
from closebook.operators.joins import broadcast_lookup
from closebook.operators.reshape import union_by_name
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import ENTRY_COLUMNS
from closebook.sources.books import Books

UNKNOWN_TYPE = "UNKNOWN"
USD_LIKE = ("USD", "USDT", "USDC")

# Maps each cash section to the account it rolls up into.
CASH_ACCOUNTS = {"bank": "CASH", "broker": "BROKER", "fixed": "FIXED"}


def build_cash_entries(holdings: Holdings) -> DataFrame:
    """Build one USD entry per report day and cash section, including sections with no cash."""
    date_spine = holdings.calendar.to_frame(holdings.books.spark).withColumn(
        "section", explode(lit(list(CASH_ACCOUNTS)))
    )
    section = col("section")
    account = coalesce(
        *(when(section == kind, name) for kind, name in CASH_ACCOUNTS.items())
    )
    return (
        union_by_name(holdings.cash_lines, date_spine)
        .groupBy("report_day", "section")
        .agg(deterministic_sum("value").alias("notional"))
        .select(
            col("report_day").alias("date_utc"),
            account.alias("account"),
            lit("USD").alias("currency"),
            when(section == "fixed", "").otherwise("Balance").alias("balance_type"),
            lit("").alias("source"),
            day_end("report_day").alias("as_of_utc"),
            col("notional").alias("balance"),
            "notional",
        )
    )


def with_account_map(entries: DataFrame, account_config: DataFrame) -> DataFrame:
    """Add ``account_type`` and ``endpoint``, defaulting to UNKNOWN and the account prefix."""
    account_map = account_config.select("account", "account_type", "endpoint")
    return broadcast_lookup(entries, account_map, ["account"]).withColumns(
        {
            "account_type": coalesce("account_type", lit(UNKNOWN_TYPE)),
            "endpoint": coalesce("endpoint", account_prefix("account")),
        }
    )


def build_balance_summary(holdings: Holdings) -> DataFrame:
    """Union asset, loan and cash entries and add type, endpoint and spreadsheet lookup keys."""
    book_entries = holdings.entries.withColumn("balance", col("balance").cast("double"))
    entries = book_entries.select(*ENTRY_COLUMNS).unionByName(
        build_cash_entries(holdings)
    )
    return with_account_map(entries, holdings.books.account_config).withColumns(
        {
            "reference_1": concat(
                "account_type", "endpoint", "account_type", "currency"
            ),
            "reference_2": concat("account_type", "endpoint"),
        }
    )


def unmapped_accounts(summary: DataFrame) -> DataFrame:
    """Return each day's accounts in the balance summary that have no configured account type."""
    unmapped = summary.where(col("account_type") == UNKNOWN_TYPE)
    return unmapped.select("date_utc", "account").distinct()


def build_currency_breakdown(summary: DataFrame) -> DataFrame:
    """Aggregate a balance summary at three levels: detail, currency, and USD-like versus other.

    Negative balances with an empty balance type are classified as margin loans.
    """
    split_cols = ["date_utc", "usd_like"]
    detail_cols = ["currency", "endpoint", "source", "balance_type"]
    is_untyped_debt = (col("balance") < 0) & (col("balance_type") == "")
    level = (
        when(grouping("currency") == 1, "split")
        .when(grouping("endpoint") == 1, "currency")
        .otherwise("detail")
    )
    return (
        summary.withColumns(
            {
                "balance_type": when(is_untyped_debt, MARGIN_LOAN).otherwise(
                    col("balance_type")
                ),
                "usd_like": col("currency").isin(*USD_LIKE),
            }
        )
        .groupingSets(
            [[*split_cols, *detail_cols], [*split_cols, "currency"], split_cols],
            *split_cols,
            *detail_cols,
        )
        .agg(
            level.alias("level"),
            F.sum("balance").alias("balance"),
            F.sum("notional").alias("notional"),
        )
        .select(
            "date_utc",
            "level",
            "usd_like",
            *(null_to_empty(name).alias(name) for name in detail_cols),
            when(col("level") != "split", col("balance")).alias("balance"),
            "notional",
        )
    )


def nav_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reported balances by currency and endpoint, and USD-like versus other."""
    return build_currency_breakdown(
        build_balance_summary(Holdings(Books(spark, data_dir)))
    )
