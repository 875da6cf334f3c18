"""The command line: one command per job. ``python -m closebook --help`` lists them."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from closebook.functions.times import BOOK_ZONE, zoned_time_text
from closebook.jobs import fill_loads
from closebook.jobs.bank_loads import BankBalanceStore
from closebook.jobs.book_tables import DATABASE, compute_fee_rates, publish_book_tables
from closebook.jobs.daily_positions import DailyPositions
from closebook.jobs.daily_summary import DailySummary, write_position_summaries
from closebook.jobs.dated_reports import (
    DAILY_PACK,
    DATED_REPORTS,
    build_dated_report,
    write_dated_reports,
    read_control_totals,
)
from closebook.jobs.extract import Extract, run_extracts
from closebook.jobs.ledger_check import write_break_pairing, write_ledger_check
from closebook.jobs.market_calendar import calendar_table, write_market_calendar
from closebook.jobs.nav_report import write_nav_report, write_strategy_report
from closebook.jobs.position_store import POSITION_REPORTS, PositionStore, report_at
from closebook.jobs.risk_model import RiskModel
from closebook.jobs.venue_balances import write_venue_balances
from closebook.operators.business_days import Roll
from closebook.operators.inclusions import ValueIndex
from closebook.operators.reshape import union_by_name
from closebook.period import ALL_DAYS, DEFAULT_CUT, Period
from closebook.plans.inbox.curve_points import read_curve_folder
from closebook.plans.inbox.statements import read_statement_folder
from closebook.plans.market.curves import zero_curves
from closebook.plans.market.derivative_marks import futures_marks_at, venue_marks_at
from closebook.plans.market.instants import parse_instants
from closebook.plans.market.options import vol_surface
from closebook.plans.market.outages import MAX_TICK_GAP, find_feed_outages
from closebook.plans.market.surface_grid import GRID_DELTAS, GRID_TENORS, surface_grid
from closebook.plans.positions.value_dates import get_market_days, value_dates
from closebook.plans.trading.eod import extract_balances
from closebook.plans.trading.instruments import (
    summarize_contract_usage,
    filter_unexpired_instruments,
)
from closebook.plans.valuation.breaks import TOLERANCE
from closebook.plans.valuation.cross_rates import USD, cross_rates
from closebook.plans.valuation.reconciliation import summarize_by_status
from closebook.plans.valuation.statement import TOTAL
from closebook.queries import discover_queries
from closebook.session import build_session
from closebook.sinks.published import PublishedTables
from closebook.sources.adhoc import run_sql
from closebook.sources.books import (
    Books,
    read_tables_with_inferred_schema,
    stream_table,
)
from closebook.sources.catalog import freshness
from closebook.sources.inbox import read_inbox, stream_inbox
from closebook.sources.keys import find_candidate_keys
from closebook.sources.schemas import SCHEMAS
from closebook.sources.stores import Store
from closebook.streaming.balances import BrokerCash, LatestBalances
from closebook.streaming.bars import HourlyBars
from closebook.streaming.fills import BackfillMatches, NetPositions
from closebook.streaming.positions import CurrentPositions

Command = Callable[[SparkSession, Namespace], DataFrame]

PREVIEW_ROWS = 200

LIVE_TABLES = {
    "balances": LatestBalances,
    "broker-cash": BrokerCash,
    "net-positions": NetPositions,
    "backfill-corrections": BackfillMatches,
    "hourly-bars": HourlyBars,
    "open-positions": CurrentPositions,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or print a preview of it.

    A command that stores nothing itself must be told which, so that no result is cut unasked.
    """
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(
        build_session(f"closebook {args.command}", settings=settings), args
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show or PREVIEW_ROWS, truncate=False)


def _daily_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the six position, balance and trading reports of each day."""
    totals = DailySummary(
        _books_from_args(spark, args),
        args.out,
        _period_from_args(args),
        args.incremental,
    ).run()
    return totals.orderBy("report_day", "report")


def _nav(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each day's net asset value statement with its detail."""
    statement = write_nav_report(
        _books_from_args(spark, args), args.out, _period_from_args(args)
    )
    return statement.where(statement.section == TOTAL).orderBy("report_day", "label")


def _strategies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the account lines of the financed strategies."""
    values = write_strategy_report(
        _books_from_args(spark, args), args.out, _period_from_args(args)
    )
    return values.orderBy("report_day", "strategy")


def _venue_balances(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the balances that the venues' own feeds showed at each day's cut."""
    balances = write_venue_balances(
        _books_from_args(spark, args), args.out, _period_from_args(args)
    )
    return balances.groupBy("report_day").count().orderBy("report_day")


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the ledger rows that the valuation includes and ignores."""
    classified = write_ledger_check(
        _books_from_args(spark, args), args.out, _period_from_args(args)
    )
    return summarize_by_status(classified).orderBy("date_utc")


def _pair_breaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the reconciliation's breaks that explain each other, and those left open."""
    totals = write_break_pairing(
        _books_from_args(spark, args), args.out, _period_from_args(args), args.tolerance
    )
    return totals.orderBy("date_utc", "currency")


def _cross_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Derive every currency's rate in one of them, through the fewest spot pairs."""
    return cross_rates(
        _books_from_args(spark, args), _period_from_args(args), args.into.upper()
    )


def _position_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store all venue and futures positions with the spans in which they hold."""
    store = PositionStore(spark, args.out)
    store.rebuild(_books_from_args(spark, args))
    return store.history()


def _positions_at(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the open positions of any instant in the stored history."""
    return PositionStore(spark, args.history).at(args.instant)


def _report_at(spark: SparkSession, args: Namespace) -> DataFrame:
    """Value the venue derivatives or the listed futures as they stood at any instant."""
    return report_at(_books_from_args(spark, args), args.name, args.instant)


def _calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the futures market's numbered business days with their holidays."""
    write_market_calendar(_books_from_args(spark, args), args.out)
    return calendar_table(spark, args.out).read().orderBy("business_day")


def _value_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give the futures fills of some trade dates their value dates and days to expiry."""
    books = _books_from_args(spark, args)
    fills = books.during(_period_from_args(args), "fills")
    market = get_market_days(books.daily_marks)
    return value_dates(fills, books.instruments, market, args.cut, args.roll)


def _risk_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the covariance of all coins' hourly returns, and its principal factors."""
    factors = RiskModel(spark, args.out).fit(
        _books_from_args(spark, args), _period_from_args(args)
    )
    return factors.orderBy("factor", desc("loading"))


def _outages(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stretches in which a price series was silent."""
    return find_feed_outages(
        _books_from_args(spark, args).price_ticks, args.longer_than
    )


def _vol_grid(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read each day's arbitrage-free volatility surface at some deltas and tenors."""
    ticks = _books_from_args(spark, args).during(_period_from_args(args), "price_ticks")
    return surface_grid(ticks, args.deltas, args.tenors)


def _keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find every minimal set of columns that identifies the rows of some tables."""
    keys = find_candidate_keys(
        read_tables_with_inferred_schema(spark, args.data, args.tables)
    )
    return keys.orderBy("table_name", "null_key_rows", "column_count", "key_columns")


def _links(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the columns whose values stand in another table, or the values that break such links."""
    index = ValueIndex.of(
        read_tables_with_inferred_schema(spark, args.data, args.tables)
    )
    found = (
        index.orphans(args.min_percent)
        if args.orphans
        else index.links(args.min_percent)
    )
    return found.orderBy(*found.columns)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish fills and end-of-day entries as catalog tables that join without a shuffle."""
    published = publish_book_tables(
        _books_from_args(spark, args), args.out, buckets=args.buckets
    )
    return compute_fee_rates(published.fills, published.trading_eod)


def _position_summaries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise position files written earlier, without reading the books."""
    return write_position_summaries(spark, args.out, _period_from_args(args))


def _client_balances(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the raw end-of-day balances of some clients in some accounts."""
    entries = _books_from_args(spark, args).trading_eod
    return extract_balances(
        entries, args.clients, args.accounts, _period_from_args(args)
    )


def _broker_statements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a folder of broker statements and say which are unusable, and why."""
    return read_statement_folder(spark, args.folder).orderBy("file_name")


def _zero_curves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bootstrap a zero-rate curve from each file in a folder of deposit and bond yields."""
    market = (
        get_market_days(Books(spark, args.holidays).daily_marks)
        if args.holidays
        else None
    )
    return zero_curves(read_curve_folder(spark, args.folder), market=market)


def _freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print each store's last date."""
    return freshness(_books_from_args(spark, args)).orderBy("table_name")


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any report by name; a dated one also for some days, clients, accounts or another cut."""
    period = _period_from_args(args)
    if period == ALL_DAYS and not (args.clients or args.accounts):
        return discover_queries()[args.name](spark, args.data)
    try:
        return build_dated_report(
            _books_from_args(spark, args),
            args.name,
            period,
            args.clients,
            args.accounts,
        )
    except ValueError as refusal:
        raise SystemExit(str(refusal)) from refusal


def _dated_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write profit, fill, break, name, price and contract reports per day."""
    books = _books_from_args(spark, args)
    period = _period_from_args(args)
    names = (args.clients, args.accounts)
    written = write_dated_reports(books, args.out, args.reports, period, *names)
    return read_control_totals(books, args.out, written, period).orderBy(
        "report_day", "report"
    )


def _marks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up all futures and venue marks at some instants."""
    books = _books_from_args(spark, args)
    instants = parse_instants(spark, args.instants)
    venues = venue_marks_at(books.price_ticks, books.instruments, instants)
    marks = union_by_name(
        venues.withColumn("feed", lit("venue")),
        futures_marks_at(books.price_ticks, instants),
    )
    return marks.withColumn("chicago_time", zoned_time_text("mark_time"))


def _vol_surface(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the implied-volatility surface at some instants."""
    return vol_surface(
        _books_from_args(spark, args).price_ticks, parse_instants(spark, args.instants)
    )


def _contracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the contracts alive since a day, or how the listings of some symbols were traded."""
    books = _books_from_args(spark, args)
    if args.symbols:
        return summarize_contract_usage(books.fills, books.instruments, args.symbols)
    return filter_unexpired_instruments(books.instruments, lit(args.since))


def _daily_positions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend the stored daily positions by deliveries of fills, and list what has been restated."""
    store = DailyPositions(spark, args.out)
    store.take_in(spark.read.schema(SCHEMAS["fills"]).parquet(args.delivery))
    return store.restatements().orderBy(desc("arrival_day"), "report_day")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables, with :name markers bound to parameters."""
    published = (
        PublishedTables(spark, args.published, DATABASE).attach()
        if args.published
        else {}
    )
    return run_sql(
        _books_from_args(spark, args, **published), args.sql, **dict(args.param)
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a table or a query's result from a relational store into a data folder."""
    extract = Extract(args.table, args.time_column, args.query, args.split_by)
    store = Store.from_settings(spark, args.store)
    return run_extracts(
        store, [extract], args.out, _period_from_args(args), args.connections
    ).orderBy("day")


def _load_fills(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery of fills into a stored table; one that is sent again changes nothing."""
    delivery = spark.read.parquet(args.delivery)
    if args.mode == "upsert":
        table = fill_loads.trades_table(spark, args.out)
        fill_loads.upsert_fills(table, args.name, delivery)
    elif args.mode == "insert-missing":
        table = fill_loads.fills_table(spark, args.out)
        fill_loads.insert_missing_fills(table, args.name, delivery)
    else:
        table = fill_loads.fills_table(spark, args.out)
        table.append(args.name, delivery)
    return fill_loads.compute_control_totals(table.read()).orderBy(
        "trade_date", "feed", "market"
    )


def _load_bank_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply new change files to the stored bank balances and list the rejected lines."""
    store = BankBalanceStore(spark, args.out)
    store.merge(_books_from_args(spark, args))
    return store.rejected_lines().orderBy("file_name", "line_no")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a live table up to date, or with --every keep it so until stopped."""
    table = LIVE_TABLES[args.table](spark, args.out)
    if args.inbox and table.source == "inbox_files":
        rows = stream_inbox(spark, args.inbox)
    else:
        rows = stream_table(spark, args.data, table.source)
    table.start(rows, args.every).awaitTermination()
    return table.read()


def _compact_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the table of the stopped backfill-corrections stream with one row per trade."""
    table = BackfillMatches(spark, args.out)
    table.compact()
    return table.read()


def _books_from_args(
    spark: SparkSession, args: Namespace, **tables: DataFrame
) -> Books:
    if args.inbox:
        tables["inbox_files"] = read_inbox(spark, args.inbox)
    return Books(spark, args.data, **tables)


def _period_from_args(args: Namespace) -> Period:
    days = args.days
    if args.last is not None:
        today = datetime.now(ZoneInfo(BOOK_ZONE)).date()
        days = [today - timedelta(days=back) for back in range(1, args.last + 1)]
    return Period.of(days, getattr(args, "cut", DEFAULT_CUT))


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``, the value being a date, JSON, or else plain text."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _wall_time(text: str) -> datetime:
    """A Chicago wall time, or a time with an offset as the clocks in Chicago show it."""
    given = datetime.fromisoformat(text)
    return (
        given.astimezone(ZoneInfo(BOOK_ZONE)).replace(tzinfo=None)
        if given.tzinfo
        else given
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    shared_options = (ArgumentParser(add_help=False) for _ in range(7))
    data, inbox, out, days, cut, names, instants = shared_options
    data.add_argument("--data", required=True, help="the folder with the source tables")
    inbox.add_argument(
        "--inbox", help="a folder of dropped files to read in place of inbox_files"
    )
    out.add_argument("--out", required=True, help="the folder to write to")
    which = days.add_mutually_exclusive_group()
    which.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all days"
    )
    which.add_argument(
        "--last", type=int, metavar="N", help="the N days before today in Chicago"
    )
    cut.add_argument(
        "--cut", type=time.fromisoformat, default=DEFAULT_CUT, help="Chicago time"
    )
    names.add_argument("--clients", nargs="+", help="names, or @FILE with one per line")
    names.add_argument(
        "--accounts", nargs="+", help="names, or @FILE with one per line"
    )
    instants.add_argument(
        "instants", nargs="+", help="Chicago time, ISO UTC or epoch microseconds"
    )

    about = "The daily close of a trading firm, on Spark."
    parser = ArgumentParser("closebook", description=about, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Command, *options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        may_be_cut = out not in options and run != _freshness
        result = added.add_mutually_exclusive_group(required=may_be_cut)
        result.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        result.add_argument(
            "--show", type=int, metavar="ROWS", help="print only so many rows"
        )
        added.set_defaults(run=run, inbox=None)
        return added

    command(_daily_summary, data, inbox, out, days, cut).add_argument(
        "--incremental",
        action="store_true",
        help="keep futures sums; redo only changed days",
    )
    command(_nav, data, inbox, out, days)
    command(_strategies, data, out, days)
    command(_venue_balances, data, out, days, cut)
    command(_reconcile, data, out, days)
    command(_pair_breaks, data, out, days).add_argument(
        "--tolerance",
        type=Decimal,
        default=TOLERANCE,
        help="a share of the larger balance",
    )
    command(_cross_rates, data, days).add_argument(
        "--into", default=USD, metavar="CURRENCY"
    )
    command(_position_summaries, out, days, cut)
    command(_position_history, data, out)
    command(_calendar, data, out)
    command(_value_dates, data, days, cut).add_argument(
        "--roll", type=Roll, choices=list(Roll), default=Roll.FOLLOWING
    )
    command(_risk_model, data, out, days)
    command(_outages, data).add_argument(
        "--longer-than", type=_seconds, default=MAX_TICK_GAP, metavar="SECONDS"
    )
    command(_keys, data).add_argument(
        "tables", nargs="+", help="any tables of the folder"
    )
    links = command(_links, data)
    links.add_argument("tables", nargs="+", help="two or more tables of the folder")
    links.add_argument(
        "--min-percent", type=int, default=90, help="of a column's different values"
    )
    links.add_argument(
        "--orphans", action="store_true", help="list the values that a target lacks"
    )
    command(_publish, data, out).add_argument(
        "--buckets", type=int, help="default: by size"
    )
    command(_compact_backfill, out)
    command(_freshness, data)
    command(_load_bank_changes, data, inbox, out)
    command(_broker_statements).add_argument("folder")
    command(_marks, data, instants)
    command(_vol_surface, data, instants)
    command(_daily_positions, out).add_argument(
        "delivery", help="Parquet files with the fills"
    )
    command(_report, data, days, cut, names).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    command(_dated_reports, data, out, days, names).add_argument(
        "--reports",
        nargs="+",
        choices=DATED_REPORTS,
        default=list(DAILY_PACK),
        metavar="NAME",
    )

    positions_at = command(_positions_at)
    valued_at = command(_report_at, data)
    positions_at.add_argument(
        "--history", required=True, help="the folder of position-history"
    )
    valued_at.add_argument("name", choices=POSITION_REPORTS)
    for at_instant in (positions_at, valued_at):
        at_instant.add_argument(
            "instant", type=_wall_time, help="Chicago time, or with an offset"
        )

    curves = command(_zero_curves)
    curves.add_argument("folder")
    curves.add_argument(
        "--holidays", metavar="DATA", help="pay on a data folder's business days"
    )

    vol_grid = command(_vol_grid, data, days)
    vol_grid.add_argument(
        "--deltas", nargs="+", type=int, default=GRID_DELTAS, metavar="PERCENT"
    )
    vol_grid.add_argument(
        "--tenors", nargs="+", type=int, default=GRID_TENORS, metavar="DAYS"
    )

    contracts = command(_contracts, data).add_mutually_exclusive_group(required=True)
    contracts.add_argument("--since", type=date.fromisoformat)
    contracts.add_argument("--symbols", nargs="+")

    client_balances = command(_client_balances, data, days)
    client_balances.add_argument("--clients", nargs="+", required=True)
    client_balances.add_argument("--accounts", nargs="+", required=True)

    sql = command(_sql, data, inbox)
    sql.add_argument("sql")
    sql.add_argument(
        "--published", help="a folder of publish, to read its two tables from"
    )
    sql.add_argument(
        "--param", action="append", type=_parameter, default=[], metavar="NAME=VALUE"
    )

    extract = command(_extract, out, days)
    extract.add_argument("store", help="the name in spark.closebook.store.<name>.url")
    extract.add_argument("table")
    extract.add_argument(
        "--time-column", required=True, help="the date or time to lay out by"
    )
    extract.add_argument(
        "--query", help="SQL to run in the store in place of reading the table"
    )
    extract.add_argument(
        "--split-by", help="the column to divide among the connections"
    )
    extract.add_argument("--connections", type=int, default=8)

    load_fills = command(_load_fills, out)
    load_fills.add_argument("mode", choices=["append", "insert-missing", "upsert"])
    load_fills.add_argument("delivery", help="Parquet files with the fills")
    load_fills.add_argument(
        "--name", required=True, help="what identifies this delivery"
    )

    stream = command(_stream, data, inbox, out)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument("--every", type=_seconds, metavar="SECONDS")
    return parser
