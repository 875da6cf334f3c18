"""Build dated reports for selected days, clients and accounts, partitioned by date.

A single-day run matches that day's rows in the full report and reads only the data it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from closebook.functions.amounts import deterministic_sum
from closebook.functions.times import day_of
from closebook.operators.days import Calendar
from closebook.operators.joins import Names, filter_by_names
from closebook.operators.reshape import union_by_name
from closebook.period import ALL_DAYS, DEFAULT_CUT, Period
from closebook.plans.market import derivative_marks, options, rates
from closebook.plans.market.surface_grid import surface_grid
from closebook.plans.positions.backfill import backfilled_on_trading_days
from closebook.plans.positions.futures import held_on_trading_days, settled_positions
from closebook.plans.positions.snapshots import net_open_positions
from closebook.plans.trading import eod, fills, instruments, names, pnl
from closebook.plans.trading.backtest import backtest
from closebook.plans.valuation import ledger, reconciliation
from closebook.plans.valuation.cash import valued_bank_rows
from closebook.plans.valuation.controls import unpriced_holdings
from closebook.plans.valuation.cross_rates import recovered_values
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.marks import mark_table
from closebook.session import new_run_dir, run_concurrently
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

Plan = Callable[[Books, Period], DataFrame]


@dataclass(frozen=True)
class DatedReport:
    """A report definition: its plan, date column (``day``) and control total column (``control``).

    ``at_cut`` marks reports that show positions as of the period's cutoff and so depend on it.
    """

    plan: Plan
    day: str
    control: str
    at_cut: bool = False

    def rows(
        self,
        books: Books,
        period: Period = ALL_DAYS,
        clients: Names | None = None,
        accounts: Names | None = None,
    ) -> DataFrame:
        """Return the period's rows, filtered by client and account where those columns exist."""
        df = self.plan(books, period).where(period.includes(day_of(self.day)))
        for column, allowed_names in {"client": clients, "account": accounts}.items():
            if column in df.columns:
                df = filter_by_names(df, column, allowed_names)
        return df

    def day_first(self, df: DataFrame) -> DataFrame:
        """Move the date column first, or prepend ``report_day`` if that column is a timestamp."""
        if dict(df.dtypes)[self.day] == "date":
            return df.select(self.day, *df.drop(self.day).columns)
        return df.select(day_of(self.day).alias("report_day"), "*")


def _make_daily_plan(
    plan: Callable[..., DataFrame], *tables: str, margin: int = 0
) -> Plan:
    """Wrap a plan over ``tables`` where each day depends only on rows within ``margin`` days."""

    def run_for_period(books: Books, period: Period) -> DataFrame:
        return plan(*(books.during(period.widened(margin), table) for table in tables))

    return run_for_period


def _make_holdings_plan(plan: Callable[[Holdings], DataFrame]) -> Plan:
    return lambda books, period: plan(Holdings(books, period))


def _build_daily_catalog(books: Books, period: Period) -> DataFrame:
    daily_instruments = books.instruments.withColumn(
        "report_day", _get_report_calendar(books, period).each_day()
    )
    return instruments.filter_unexpired_instruments(
        daily_instruments, col("report_day"), per=["report_day"]
    )


def _get_report_calendar(books: Books, period: Period) -> Calendar:
    return (
        Calendar(tuple(sorted(period.days)))
        if period.days
        else ledger.get_report_days(books)
    )


DAILY_PACK = {
    "client_pnl_by_type": DatedReport(
        _make_daily_plan(pnl.pnl_by_type, "trading_eod", "eod_balances"),
        "trade_date",
        "pnl",
    ),
    "client_pnl_attribution": DatedReport(
        pnl.pnl_attribution, "trade_date", "notional"
    ),
    "client_fill_summary": DatedReport(
        _make_daily_plan(fills.client_trading, "fills"), "trade_date", "notional"
    ),
    "account_fill_summary": DatedReport(
        _make_daily_plan(fills.account_trading, "fills"), "trade_date", "notional"
    ),
    "fills_vs_eod_breaks": DatedReport(
        pnl.unexplained_moves, "trade_date", "unexplained"
    ),
    "feed_vs_ledger_breaks": DatedReport(
        _make_holdings_plan(reconciliation.feed_breaks), "report_day", "feed_balance"
    ),
    "invalid_trading_names": DatedReport(
        _make_daily_plan(names.idle_names, "trading_eod", "fills"),
        "trade_date",
        "position_count",
    ),
    "ohlc_daily_bars": DatedReport(
        _make_daily_plan(rates.daily_bars, "price_ticks"), "bar_date", "close_price"
    ),
    "contract_catalog": DatedReport(
        _build_daily_catalog, "report_day", "contract_size"
    ),
}

DATED_REPORTS = DAILY_PACK | {
    "daily_active_names": DatedReport(
        _make_daily_plan(names.active_names, "fills", "eod_balances"),
        "report_day",
        "in_ledger",
    ),
    "eod_instrument_positions": DatedReport(
        _make_daily_plan(eod.instrument_positions, "trading_eod", "instruments"),
        "trade_date",
        "position",
    ),
    "traded_instruments": DatedReport(
        _make_daily_plan(instruments.listings_in_use, "trading_eod", "instruments"),
        "trade_date",
        "qty_multiplier",
    ),
    "backtest_symbols": DatedReport(
        _make_daily_plan(eod.open_instruments, "trading_eod", "instruments"),
        "trade_date",
        "contract_size",
    ),
    "backtest_price_history": DatedReport(
        eod.price_history, "trade_date", "closing_price"
    ),
    "backtest_client_pnl": DatedReport(backtest, "trade_date", "total_pnl"),
    "futures_positions": DatedReport(
        settled_positions, "eod_date", "notional", at_cut=True
    ),
    "futures_net_positions": DatedReport(
        held_on_trading_days, "report_day", "notional", at_cut=True
    ),
    "net_open_positions_report": DatedReport(
        net_open_positions, "report_day", "notional", at_cut=True
    ),
    "backfill_cash_positions": DatedReport(
        backfilled_on_trading_days, "report_day", "position"
    ),
    "nav_assets": DatedReport(ledger.asset_book, "date_utc", "notional"),
    "nav_loans": DatedReport(ledger.loan_book, "date_utc", "notional"),
    "ops_eod_balances": DatedReport(ledger.whole_ledger, "date_utc", "notional"),
    "outstanding_loans": DatedReport(ledger.loans_outstanding, "report_day", "balance"),
    "bank_positions": DatedReport(valued_bank_rows, "balance_date", "notional"),
    "unpriced_currencies": DatedReport(
        _make_holdings_plan(unpriced_holdings), "date_utc", "balance"
    ),
    "cross_rate_valuation": DatedReport(
        _make_holdings_plan(recovered_values), "mark_date", "recovered_notional"
    ),
    "reconciliation_buckets": DatedReport(
        _make_holdings_plan(reconciliation.view_buckets), "report_day", "notional"
    ),
    "daily_mark_table": DatedReport(mark_table, "mark_date", "mark"),
    "top_coins_by_rank": DatedReport(
        _make_daily_plan(rates.largest_coins, "daily_marks"), "mark_date", "volume"
    ),
    "futures_marks": DatedReport(
        _make_daily_plan(derivative_marks.futures_marks_at, "price_ticks", margin=1),
        "mark_time",
        "price",
    ),
    "venue_marks": DatedReport(
        _make_daily_plan(
            derivative_marks.venue_marks_at, "price_ticks", "instruments", margin=1
        ),
        "mark_time",
        "price",
    ),
    "option_vol_surface": DatedReport(
        _make_daily_plan(options.vol_surface, "price_ticks", margin=1),
        "surface_time",
        "mark_iv",
    ),
    "vol_surface_grid": DatedReport(
        _make_daily_plan(surface_grid, "price_ticks"), "quote_date", "iv"
    ),
}


def build_dated_report(
    books: Books,
    name: str,
    period: Period = ALL_DAYS,
    clients: Names | None = None,
    accounts: Names | None = None,
) -> DataFrame:
    """Build one dated report. Raises ``ValueError`` for an unsupported name, filter or cutoff."""
    if name not in DATED_REPORTS:
        raise ValueError(
            f"only these take days and names: {', '.join(sorted(DATED_REPORTS))}"
        )
    if period.cut != DEFAULT_CUT and not DATED_REPORTS[name].at_cut:
        raise ValueError(f"{name} is not taken at a cut")
    df = DATED_REPORTS[name].rows(books, period, clients, accounts)
    for column, allowed_names in {"client": clients, "account": accounts}.items():
        if allowed_names is not None and column not in df.columns:
            raise ValueError(f"{name} has no {column} to choose by")
    return df


def write_dated_reports(
    books: Books,
    out_dir: str,
    reports: Sequence[str] = tuple(DAILY_PACK),
    period: Period = ALL_DAYS,
    clients: Names | None = None,
    accounts: Names | None = None,
) -> dict[str, StructType]:
    """Overwrite report partitions for ``period`` (default: all report days); return the schemas."""
    folder = ReportFolder(books.spark, out_dir, _get_report_calendar(books, period))

    def write_report(name: str) -> StructType:
        report = DATED_REPORTS[name]
        df = report.day_first(report.rows(books, period, clients, accounts))
        folder.write(Report(name), df)
        return df.schema

    reports = list(dict.fromkeys(reports))
    return dict(
        zip(
            reports,
            run_concurrently(books.spark, *(partial(write_report, n) for n in reports)),
        )
    )


def read_control_totals(
    books: Books,
    out_dir: str,
    schemas: Mapping[str, StructType],
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Return the written row count and sum of absolute control values per day and report."""
    folder = ReportFolder(books.spark, out_dir, _get_report_calendar(books, period))

    def read_control_columns(name: str) -> DataFrame:
        df = folder.read(Report(name), schemas[name])
        control = F.abs(col(DATED_REPORTS[name].control).cast("double"))
        control_df = df.select(df.columns[0], lit(name), lit(1), control)
        return control_df.toDF("report_day", "report", "rows", "control")

    report_spine = folder.calendar.to_frame(books.spark).select(
        "report_day",
        explode(lit(list(schemas)).cast("array<string>")).alias("report"),
        lit(0).alias("rows"),
        lit(0.0).alias("control"),
    )
    return (
        union_by_name(report_spine, *map(read_control_columns, schemas))
        .groupBy("report_day", "report")
        .agg(
            F.sum("rows").alias("row_count"),
            deterministic_sum("control").alias("control_total"),
        )
    )


def dated_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the nine daily reports, then write the last day, and return the control totals."""
    books = Books(spark, data_dir)
    out_dir = new_run_dir(spark, "dated-reports")
    schemas = {}
    days = ledger.get_report_days(books).days
    for batch_days in filter(None, [days[:-1], days[-1:]]):
        schemas = write_dated_reports(books, out_dir, period=Period(batch_days))
    return read_control_totals(books, out_dir, schemas)
