"""The daily net asset value (NAV) statement and its supporting detail reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, date_add, explode

from closebook.period import ALL_DAYS, Period
from closebook.plans.valuation.controls import older_cash
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import ASSET, ENTRY_COLUMNS, LOAN
from closebook.plans.valuation.statement import build_nav_statement, print_order
from closebook.plans.valuation.strategies import (
    compute_strategy_account_changes,
    compute_strategy_changes,
)
from closebook.session import materialise, new_run_dir, run_concurrently
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

SUMMARY = Report("nav_summary", order=print_order)
STRATEGY_LINES = Report(
    "strategy_lines", order=lambda: ["strategy", asc_nulls_last("line_no"), "account"]
)
ASSET_DETAIL = Report("asset_detail")
LOAN_DETAIL = Report("loan_detail")
PRICES = Report("prices")
ASSETS_AND_LOANS = Report("assets_and_loans")
OLDER_CASH = Report("older_cash")


def write_nav_report(
    books: Books, out_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Compute NAV for the period's report days, overwrite their output and return the statement.

    Each prior day is also valued for the deltas and detail reports, but gets its own output only
    if it is in the requested period.
    """
    holdings = Holdings(books, period.with_days_before()).computed()
    folder = ReportFolder(books.spark, out_dir, holdings.calendar.only(period.days))
    statement, _ = run_concurrently(
        books.spark,
        lambda: folder.publish(SUMMARY, build_nav_statement(holdings)),
        lambda: folder.write_all(_build_detail_reports(holdings)),
    )
    return statement.drop("line_no")


def write_strategy_report(
    books: Books, out_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Write each strategy's account lines in print order, and return the NAV per strategy."""
    holdings = Holdings(books, period.with_days_before())
    folder = ReportFolder(books.spark, out_dir, holdings.calendar.only(period.days))
    lines = materialise(compute_strategy_account_changes(holdings))
    folder.write(STRATEGY_LINES, lines)
    return compute_strategy_changes(lines, holdings).where(
        period.includes("report_day")
    )


def _build_detail_reports(holdings: Holdings) -> dict[Report, DataFrame]:
    def get_entries(book: str) -> DataFrame:
        return holdings.entries.where(col("book") == book).select(*ENTRY_COLUMNS)

    return {
        ASSET_DETAIL: _with_previous_day(get_entries(ASSET)),
        LOAN_DETAIL: _with_previous_day(get_entries(LOAN)),
        PRICES: _with_previous_day(holdings.marks),
        ASSETS_AND_LOANS: holdings.entries,
        OLDER_CASH: older_cash(holdings),
    }


def _with_previous_day(df: DataFrame) -> DataFrame:
    """Emit each row for two report days: the date in its first column and the following day."""
    date_col = df.columns[0]
    return df.select(
        explode(array(date_col, date_add(date_col, 1))).alias("report_day"), "*"
    )


def daily_nav_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the NAV statement for every report day."""
    return write_nav_report(Books(spark, data_dir), new_run_dir(spark, "nav-report"))


def strategy_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every financed strategy's account lines, and return its daily NAV."""
    return write_strategy_report(
        Books(spark, data_dir), new_run_dir(spark, "strategy-report")
    )
