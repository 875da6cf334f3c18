"""Bank and futures broker cash (reported on business days only), and fixed cash amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, upper, when

from closebook.functions import evaluate_once
from closebook.functions.amounts import null_to_zero, total
from closebook.functions.times import parse_compact_day
from closebook.operators.days import Calendar, carry_forward
from closebook.period import ALL_DAYS, Period
from closebook.plans.inbox.statements import broker_statements, is_usable
from closebook.plans.valuation.ledger import get_report_days
from closebook.plans.valuation.marks import mark_table, value_at_marks, with_mark
from closebook.sources.books import Books, read_table, select_rules

MANUAL_ENTRY_PROVIDER = "by hand"


def normalize_bank_balances(bank_balances: DataFrame) -> DataFrame:
    """Normalize bank balances to the common balance schema, dropping rows with no valid date."""
    return bank_balances.select(
        "id",
        evaluate_once(parse_compact_day("trade_date")).alias("balance_date"),
        col("bank_account").alias("account"),
        lit("Cash").alias("balance_type"),
        upper("currency").alias("currency"),
        null_to_zero("balance").alias("balance"),
        "insert_time",
        coalesce("api_name", lit(MANUAL_ENTRY_PROVIDER)).alias("provider"),
    ).where(col("balance_date").isNotNull())


def valued_bank_rows(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return :func:`normalize_bank_balances` for a period, with ``notional`` at same-day marks."""
    balances = books.bank_balances
    if period.days:
        balances = balances.where(
            col("trade_date").isin([f"{day:%Y%m%d}" for day in period.days])
        )
    valued = value_at_marks(
        normalize_bank_balances(balances), mark_table(books, period), "balance_date"
    )
    output_cols = [
        "id",
        "balance_date",
        "account",
        "balance_type",
        "currency",
        "balance",
    ]
    return valued.select(*output_cols, "notional", "insert_time")


def sum_balances_by_provider(bank_balances: DataFrame) -> DataFrame:
    """Sum reported balances per day, banking provider and currency."""
    per_provider = normalize_bank_balances(bank_balances).groupBy(
        "balance_date", "provider", "currency"
    )
    return per_provider.agg(
        F.sum("balance").alias("balance"), count("*").alias("row_count")
    )


def bank_cash(
    bank_balances: DataFrame, marks: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return daily cash per bank account, forward-filled from the account's latest snapshot.

    The snapshot is used as a whole: currencies missing from it are not filled from older ones.
    Foreign cash is valued at the report day's mark, and USD at par.
    """
    daily_balances = (
        normalize_bank_balances(bank_balances)
        .withColumnsRenamed({"account": "bank_account", "balance_date": "used_date"})
        .groupBy("bank_account", "currency", "used_date")
        .agg(total("balance").alias("balance"))
    )
    forward_filled = carry_forward(
        daily_balances, ["bank_account"], "used_date", calendar
    )
    rate = when(col("currency") == "USD", 1.0).otherwise(null_to_zero("mark"))
    return with_mark(forward_filled, marks, "report_day").select(
        "report_day",
        "bank_account",
        "currency",
        "used_date",
        rollback_days(),
        "balance",
        (col("balance") * rate).alias("notional"),
    )


def broker_cash(inbox_files: DataFrame, calendar: Calendar) -> DataFrame:
    """Forward-fill each broker account's total equity from its latest usable statement."""
    usable_statements = (
        broker_statements(inbox_files)
        .where(is_usable())
        .select("account", col("statement_date").alias("used_date"), "total_equity")
    )
    forward_filled = carry_forward(
        usable_statements, ["account"], "used_date", calendar
    )
    return forward_filled.select(
        "report_day", "account", "used_date", rollback_days(), "total_equity"
    )


def fixed_cash(report_rules: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand each manual cash rule to one USD ``amount`` per report day in its date range."""
    rules = select_rules(report_rules, "fixed_cash", "amount", "start_date", "end_date")
    daily_rules = rules.withColumn("report_day", calendar.each_day_in("start_date"))
    return daily_rules.where(col("report_day") <= col("end_date")).select(
        "report_day", "amount"
    )


def rollback_days() -> Column:
    """Return the number of days from ``used_date`` to ``report_day``."""
    return datediff("report_day", "used_date").alias("rollback_days")


def bank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bank balances in the common schema, valued at same-day marks."""
    return valued_bank_rows(Books(spark, data_dir))


def bank_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total reported cash per banking provider, day and currency."""
    return sum_balances_by_provider(read_table(spark, data_dir, "bank_balances"))


def bank_cash_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled cash per bank account and report day, with its source date."""
    books = Books(spark, data_dir)
    return bank_cash(books.bank_balances, mark_table(books), get_report_days(books))


def broker_cash_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled cash per broker account and report day, with its source date."""
    books = Books(spark, data_dir)
    return broker_cash(books.inbox_files, get_report_days(books))
