"""Daily reconciliation reports: ledger rows ignored by the valuation, and open breaks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.period import ALL_DAYS, Period
from closebook.plans.valuation import breaks
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.reconciliation import (
    IGNORED,
    INCLUDED,
    classify_ledger,
    summarize_by_status,
)
from closebook.session import materialise, new_run_dir
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

INCLUDED_ROWS = Report("included_rows", order=lambda: ["account", "currency"])
IGNORED_ROWS = Report("ignored_rows", order=lambda: ["account", "currency"])
TOTALS = Report("reconciliation_totals")
BREAK_PAIRS = Report("break_pairs")
OPEN_BREAKS = Report("open_breaks")


def write_ledger_check(
    books: Books, out_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Write included rows, ignored rows and their totals, and return all rows with their status."""
    holdings = Holdings(books, period)
    classified = materialise(classify_ledger(holdings))
    ReportFolder(books.spark, out_dir, holdings.calendar).write_all(
        {
            INCLUDED_ROWS: classified.where(col("status") == INCLUDED),
            IGNORED_ROWS: classified.where(col("status") == IGNORED),
            TOTALS: summarize_by_status(classified),
        }
    )
    return classified


def write_break_pairing(
    books: Books,
    out_dir: str,
    period: Period = ALL_DAYS,
    tolerance: Decimal = breaks.TOLERANCE,
) -> DataFrame:
    """Write matched break pairs and open breaks, and return totals per day and currency."""
    holdings = Holdings(books, period)
    matches = materialise(breaks.match_breaks(holdings, tolerance))
    ReportFolder(books.spark, out_dir, holdings.calendar).write_all(
        {
            BREAK_PAIRS: breaks.get_matched_break_details(matches),
            OPEN_BREAKS: breaks.open_breaks(matches),
        }
    )
    return breaks.summarize_breaks(matches)


def reconciliation_break_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each day's ledger breaks to report breaks, and return the unmatched counts."""
    return write_break_pairing(
        Books(spark, data_dir), new_run_dir(spark, "break-pairing")
    )


def nav_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily valuations against the ledger, and return each ledger row with its status."""
    return write_ledger_check(
        Books(spark, data_dir), new_run_dir(spark, "ledger-check")
    )
