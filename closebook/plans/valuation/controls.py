"""Data quality checks for silent valuation errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    when,
)

from closebook.functions.amounts import null_to_zero
from closebook.functions.times import compact_day_text, previous_business_day
from closebook.operators.joins import lookup
from closebook.plans.inbox.statements import OK, broker_statements
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import book_entries, roll_up_vault
from closebook.plans.valuation.marks import with_mark
from closebook.plans.valuation.statement import TOTAL, build_nav_statement
from closebook.sources.books import Books

UNCHANGED_TOLERANCE_USD = 0.000001


def find_unchanged_lines(statement: DataFrame, account_config: DataFrame) -> DataFrame:
    """Return unmuted lines unchanged since the previous day, which may indicate a stale feed."""
    unchanged = statement.where(
        (col("section") != TOTAL) & (F.abs("delta") <= UNCHANGED_TOLERANCE_USD)
    )
    muted = account_config.where("alert_muted").select(col("account").alias("label"))
    alerts = lookup(unchanged, muted, ["label"], "left_anti")
    return alerts.select("report_day", "section", "label", "value")


def older_cash(holdings: Holdings) -> DataFrame:
    """Return each report day's bank and broker accounts whose cash was forward-filled."""
    staleness_cols = ["used_date", "rollback_days"]
    banks = holdings.bank_cash.selectExpr(
        "report_day", "'bank' AS kind", "bank_account AS account", *staleness_cols
    )
    brokers = holdings.broker_cash.selectExpr(
        "report_day", "'broker' AS kind", "account", *staleness_cols
    )
    return banks.distinct().unionByName(brokers).where(col("rollback_days") > 0)


def find_overdue_statements(holdings: Holdings) -> DataFrame:
    """Return overdue broker statements per report day, with their expected file names.

    From an account's first statement onward, one is due for the previous business day.
    ``status`` is ``missing`` or the reason the received file is unusable.
    """
    statements = broker_statements(holdings.books.inbox_files).where(
        "account IS NOT NULL"
    )
    first_due = date_add(F.min("statement_date"), 1).alias("first_due")
    file_name = concat(
        "account", lit("_"), compact_day_text("statement_date"), lit(".CSV")
    )
    expected = (
        statements.groupBy("account")
        .agg(first_due)
        .withColumn("report_day", holdings.calendar.each_day_in("first_due"))
        .withColumn("statement_date", previous_business_day("report_day"))
        .where(date_add("statement_date", 1) >= col("first_due"))
        .select(
            "report_day", "account", "statement_date", file_name.alias("expected_file")
        )
    )
    received = statements.select("account", "statement_date", "status")
    joined = lookup(expected, received, ["account", "statement_date"]).fillna(
        {"status": "missing"}
    )
    return joined.where(col("status") != OK)


def find_account_config_gaps(books: Books) -> DataFrame:
    """Find account configuration gaps that keep balances out of the NAV statement.

    ``no_book``: nonzero balance but no asset or loan label. ``unmapped``: reported without an
    account type. ``unlisted``: reported but has no statement line.
    """

    def summarize_by_account(df: DataFrame) -> DataFrame:
        per_account = df.groupBy("account").agg(
            count("*").alias("row_count"),
            F.min("date_utc").alias("first_date"),
            F.max("date_utc").alias("last_date"),
        )
        return per_account.join(books.account_config, "account", "left")

    no_book = when(coalesce("asset_label", "loan_label").isNull(), "no_book")
    unmapped = when(col("account_type").isNull(), "unmapped")
    unlisted = when(col("nav_section").isNull(), "unlisted")
    raw = summarize_by_account(books.eod_balances.where(col("balance") != 0))
    reported = summarize_by_account(roll_up_vault(book_entries(books)))
    return (
        raw.withColumn("problem", no_book)
        .unionByName(reported.withColumn("problem", explode(array(unmapped, unlisted))))
        .where(col("problem").isNotNull())
        .select("problem", "account", "row_count", "first_date", "last_date")
    )


def unpriced_holdings(holdings: Holdings) -> DataFrame:
    """Summarize holdings whose mark is ``missing`` or ``zero`` per day, book and currency."""
    entries = with_mark(
        book_entries(holdings.books, holdings.period), holdings.marks, "date_utc"
    )
    reason = when(col("mark").isNull(), "missing").otherwise("zero")
    return (
        entries.where(null_to_zero("mark") == 0)
        .groupBy("date_utc", "book", "currency", reason.alias("reason"))
        .agg(
            count_distinct("account").alias("account_count"),
            F.sum("balance").alias("balance"),
        )
    )


def unchanged_account_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NAV statement lines that are unchanged since the previous day."""
    books = Books(spark, data_dir)
    return find_unchanged_lines(
        build_nav_statement(Holdings(books)), books.account_config
    )


def older_cash_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every use of forward-filled bank or broker cash in the valuation."""
    return older_cash(Holdings(Books(spark, data_dir)))


def overdue_broker_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker statements that are due but missing or unusable on each report day."""
    return find_overdue_statements(Holdings(Books(spark, data_dir)))


def unconfigured_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts missing a book, an account type or a NAV statement line."""
    return find_account_config_gaps(Books(spark, data_dir))


def unpriced_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings that the valuation silently prices at zero."""
    return unpriced_holdings(Holdings(Books(spark, data_dir)))
