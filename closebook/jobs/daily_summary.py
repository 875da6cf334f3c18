"""The daily close: six position, balance and trading reports per day."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from closebook.functions.amounts import deterministic_sum
from closebook.jobs.futures_store import refresh_futures_trading
from closebook.jobs.nav_report import OLDER_CASH
from closebook.jobs.trading_reports import TradingReports
from closebook.operators.reshape import union_by_name
from closebook.period import ALL_DAYS, Period
from closebook.plans.positions.position_file import (
    POSITION_SCHEMA,
    OpenPositions,
    net_positions_by_account,
    instrument_marks,
    open_positions,
    build_position_file,
)
from closebook.plans.valuation.balances import build_balance_summary, unmapped_accounts
from closebook.plans.valuation.controls import older_cash
from closebook.plans.valuation.holdings import Holdings
from closebook.session import materialise, new_run_dir, run_concurrently
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

log = logging.getLogger(__name__)

OPEN_POSITIONS = Report("open_positions_with_futures", by_cut=True)
BALANCE_SUMMARY = Report("exchange_balance_summary")
POSITION_FILE = Report("asset_and_open_positions", by_cut=True)
ACCOUNT_NETS = Report("position_file_summary", by_cut=True)
INSTRUMENT_MARKS = Report("position_file_marks", by_cut=True)
FUTURES_DAYS = Report("futures_days")
UNMAPPED_ACCOUNTS = Report("unmapped_accounts")


class DailySummary:
    """Daily close reports for a period's report days, written under ``out_dir``.

    :meth:`run` writes everything; the other methods write one report each and return its rows.
    Reruns overwrite only the period's date partitions.

    Futures positions depend on the full fill history. With ``incremental``, daily aggregates are
    stored under ``out_dir`` and a run recomputes only the trade dates that have new fills.
    """

    def __init__(
        self,
        books: Books,
        out_dir: str,
        period: Period = ALL_DAYS,
        incremental: bool = False,
    ):
        self.books = books
        self.incremental = incremental
        self.holdings = Holdings(books, period)
        self.folder = ReportFolder(
            books.spark, out_dir, self.holdings.calendar, period.cut
        )
        for day in sorted(set(period.days or ()) - set(self.holdings.calendar.days)):
            log.warning("%s is skipped: the ledger has not been closed for it", day)

    def run(self) -> DataFrame:
        """Write all reports and notices, and return control totals computed from the output."""
        valuation_reports, trading_reports = run_concurrently(
            self.books.spark,
            self._write_positions_and_balances,
            TradingReports(self.books, self.folder, self.holdings.period).write_all,
        )
        return self._control_totals(valuation_reports, trading_reports)

    def write_open_positions(self) -> DataFrame:
        """Write open derivatives and futures, plus the futures as-of date for each report day."""
        positions = self._open_positions
        self.folder.write_all(
            {OPEN_POSITIONS: positions.rows, FUTURES_DAYS: positions.futures_days}
        )
        return self.folder.read(OPEN_POSITIONS, POSITION_SCHEMA)

    def write_balance_summary(self) -> DataFrame:
        """Write all valued balances and the accounts missing from the account map."""
        summary = self.folder.publish(
            BALANCE_SUMMARY, build_balance_summary(self.holdings)
        )
        self.folder.write(UNMAPPED_ACCOUNTS, unmapped_accounts(summary))
        return summary

    def write_position_file(self) -> DataFrame:
        """Write balances and open positions to one file that feeds risk and reconciliation."""
        derivatives, summary = run_concurrently(
            self.books.spark,
            lambda: self._open_positions.rows,
            lambda: build_balance_summary(self.holdings),
        )
        positions = build_position_file(derivatives, summary, self.books.report_rules)
        self.folder.write(POSITION_FILE, positions)
        return read_position_files(self.folder)

    @cached_property
    def _open_positions(self) -> OpenPositions:
        futures_trading = None
        if self.incremental:
            path = f"{self.folder.path}/futures_trading"
            futures_trading = refresh_futures_trading(
                self.books.fills, path, self.holdings.period.cut
            )
        positions = open_positions(self.holdings, futures_trading)
        # Safe to collect: at most one row per report day.
        for row in positions.futures_days.where(
            "rollback_days IS DISTINCT FROM 0"
        ).collect():
            source = (
                f"are those of {row.used_date}" if row.used_date else "were not found"
            )
            log.warning("futures of %s %s", row.report_day, source)
        return positions

    def _write_positions_and_balances(self) -> dict[str, DataFrame]:
        """Compute open positions and balances once, then write them separately and combined."""
        spark = self.books.spark
        folder = self.folder
        rules = self.books.report_rules
        derivatives, summary, _ = run_concurrently(
            spark,
            lambda: materialise(self._open_positions.rows),
            lambda: materialise(build_balance_summary(self.holdings)),
            lambda: folder.write(OLDER_CASH, older_cash(self.holdings)),
        )
        outputs = run_concurrently(
            spark,
            lambda: folder.publish(OPEN_POSITIONS, derivatives),
            lambda: folder.publish(BALANCE_SUMMARY, summary),
            lambda: folder.publish(
                POSITION_FILE, build_position_file(derivatives, summary, rules)
            ),
            lambda: folder.write(FUTURES_DAYS, self._open_positions.futures_days),
            lambda: folder.write(UNMAPPED_ACCOUNTS, unmapped_accounts(summary)),
        )
        return dict(
            zip(
                [OPEN_POSITIONS.name, BALANCE_SUMMARY.name, POSITION_FILE.name], outputs
            )
        )

    def _control_totals(
        self,
        valuation_reports: dict[str, DataFrame],
        trading_reports: dict[str, DataFrame],
    ) -> DataFrame:
        def select_control_columns(name: str, df: DataFrame) -> DataFrame:
            notional = F.abs("notional") if name in valuation_reports else lit(0.0)
            control_df = df.select(df.columns[0], lit(name), lit(1), notional)
            return control_df.toDF("report_day", "report", "row", "gross")

        reports = valuation_reports | trading_reports
        report_spine = self.folder.calendar.to_frame(self.folder.spark).withColumn(
            "report", explode(lit(list(reports)))
        )
        gross_notional = when(
            col("report").isin(*valuation_reports), deterministic_sum("gross")
        )
        return (
            union_by_name(
                *(select_control_columns(name, df) for name, df in reports.items()),
                report_spine,
            )
            .groupBy("report_day", "report")
            .agg(
                count("row").alias("row_count"), gross_notional.alias("gross_notional")
            )
        )


def read_position_files(folder: ReportFolder) -> DataFrame:
    """Read position files for the folder's days, for jobs that must not re-query live stores."""
    return folder.read(POSITION_FILE, POSITION_SCHEMA)


def write_position_summaries(
    spark: SparkSession, out_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Write account nets and instrument marks alongside the position files; return the marks."""
    folder = ReportFolder.holding(spark, out_dir, POSITION_FILE, period)
    positions = read_position_files(folder)
    folder.write(ACCOUNT_NETS, net_positions_by_account(positions))
    return folder.publish(INSTRUMENT_MARKS, instrument_marks(positions))


def _build_full_history_summary(spark: SparkSession, data_dir: str) -> DailySummary:
    return DailySummary(Books(spark, data_dir), new_run_dir(spark, "daily-summary"))


def daily_summary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the close for every report day and return each report's row count and gross notional."""
    return _build_full_history_summary(spark, data_dir).run()


def open_positions_with_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return venue derivatives and listed futures for every day."""
    return _build_full_history_summary(spark, data_dir).write_open_positions()


def exchange_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return assets, loans and cash with type and endpoint for every day."""
    return _build_full_history_summary(spark, data_dir).write_balance_summary()


def asset_and_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every day's position file and return its rows."""
    return _build_full_history_summary(spark, data_dir).write_position_file()


def position_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the position files, read them back and net each account against its margin loans."""
    return net_positions_by_account(asset_and_open_positions(spark, data_dir))


def position_file_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the position files, read them back and return one mark per instrument."""
    return instrument_marks(asset_and_open_positions(spark, data_dir))
