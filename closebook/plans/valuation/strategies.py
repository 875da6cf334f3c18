"""Valuation of strategies that trade borrowed tokens, net of loan principal and interest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, when

from closebook.functions.amounts import null_to_zero, simple_interest, deterministic_sum
from closebook.operators.days import Calendar, previous_day_value
from closebook.operators.reshape import union_by_name
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.marks import with_mark
from closebook.sources.books import Books


def compute_account_values(holdings: Holdings) -> DataFrame:
    """Sum assets and loans per configured account and report day, defaulting to 0."""
    values_df = holdings.entries_to_sum.groupBy(
        col("date_utc").alias("report_day"), "account"
    ).agg(deterministic_sum("notional").alias("value"))
    accounts_df = holdings.books.account_config.select(
        holdings.calendar.each_day().alias("report_day"),
        "account",
        "nav_section",
        "strategy",
        "line_no",
    )
    lines_df = accounts_df.join(values_df, ["report_day", "account"], "left")
    return lines_df.withColumn("value", null_to_zero("value"))


def previous_value(value_col: str, line_key: list[str], calendar: Calendar) -> Column:
    """Return a line's previous-day value: 0 if absent, or null if that was not a report day."""
    was_reported = calendar.contains(date_sub("report_day", 1))
    return when(
        was_reported,
        null_to_zero(previous_day_value(value_col, line_key, "report_day")),
    )


def compute_accrued_interest(holdings: Holdings) -> DataFrame:
    """Compute unpaid simple interest per loan and report day, with principal and interest in USD.

    The day count includes both the first day and the report day. Loans with incomplete terms are
    skipped.
    """
    loans_df = (
        holdings.books.account_config.select("account", "strategy", "loan_terms.*")
        .dropna(subset=["principal", "rate", "first_day"])
        .where(col("basis") > 0)
        .withColumn("report_day", holdings.calendar.each_day_in("first_day"))
        .withColumn("interest_days", datediff("report_day", "first_day") + 1)
    )
    accrued = simple_interest(
        "principal", "rate", "interest_days", "basis"
    ) - null_to_zero("interest_paid")
    return with_mark(loans_df, holdings.marks, "report_day", currency="token").select(
        "report_day",
        "strategy",
        "account",
        "token",
        "interest_days",
        accrued.alias("accrued"),
        (col("principal") * null_to_zero("mark")).alias("principal_value"),
        (accrued * null_to_zero("mark")).alias("accrued_value"),
    )


def filter_strategy_accounts(accounts_df: DataFrame) -> DataFrame:
    """Filter :func:`compute_account_values` rows to strategy accounts, rounded to whole dollars."""
    return accounts_df.where("strategy IS NOT NULL").selectExpr(
        "report_day", "strategy", "line_no", "account", "rint(value) AS value"
    )


def compute_strategy_account_changes(holdings: Holdings) -> DataFrame:
    """Return each strategy account's value, previous-day value and day-over-day change."""
    prev_value = previous_value("value", ["account"], holdings.calendar)
    lines_df = filter_strategy_accounts(compute_account_values(holdings)).withColumn(
        "previous_value", prev_value
    )
    return lines_df.selectExpr("*", "value - previous_value AS delta")


def compute_strategy_values(lines_df: DataFrame, holdings: Holdings) -> DataFrame:
    """Compute each strategy's gross value, liabilities and net value from its account lines."""
    liabilities_df = compute_accrued_interest(holdings).where("strategy IS NOT NULL")
    return (
        union_by_name(lines_df, liabilities_df)
        .groupBy("report_day", "strategy")
        .agg(
            F.sum("value").alias("gross"),
            deterministic_sum(-col("principal_value")).alias("less_principal"),
            deterministic_sum(-col("accrued_value")).alias("less_interest"),
        )
        .selectExpr("*", "gross + less_principal + less_interest AS net")
    )


def compute_strategy_changes(lines_df: DataFrame, holdings: Holdings) -> DataFrame:
    """Return :func:`compute_strategy_values` with the previous day's net value and the change."""
    prev_net = previous_day_value("net", ["strategy"], "report_day")
    values_df = compute_strategy_values(lines_df, holdings).withColumn(
        "previous_net", prev_net
    )
    return values_df.selectExpr("*", "net - previous_net AS delta")


def loan_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accrued interest on each strategy loan per report day."""
    return compute_accrued_interest(Holdings(Books(spark, data_dir))).drop("strategy")


def strategy_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy account's current and previous-day value for every report day."""
    return compute_strategy_account_changes(Holdings(Books(spark, data_dir)))
