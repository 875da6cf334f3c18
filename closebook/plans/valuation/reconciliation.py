"""Reconcile the valuation with the operations ledger, and the ledger with the venue feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    grouping,
    inline,
    least,
    lit,
    struct,
    upper,
    when,
)

from closebook.functions.accounts import endpoint_of, is_unrealized
from closebook.functions.amounts import add_money, deterministic_sum, total
from closebook.functions.text import null_to_empty
from closebook.operators.joins import keep_listed
from closebook.operators.reshape import repeat_rows, union_by_name
from closebook.plans.feeds.balances import UTC_MIDNIGHT, balances_at
from closebook.plans.valuation.balances import (
    CASH_ACCOUNTS,
    build_cash_entries,
    with_account_map,
)
from closebook.plans.valuation.cash import normalize_bank_balances
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import (
    ASSET,
    ENTRY_COLUMNS,
    ENTRY_KEY,
    LEDGER,
    LOAN,
    VAULT,
    book_entries,
)
from closebook.plans.valuation.marks import value_at_marks
from closebook.sources.books import Books

INCLUDED, IGNORED = "included", "ignored"
MATCH_TOLERANCE = Decimal("0.000001")

_SIDES = (LEDGER, ASSET, LOAN)


def classify_ledger(holdings: Holdings) -> DataFrame:
    """Return every ledger row with its reporting label and a ``status`` of included or ignored.

    A row is included if it has a match in either book. Rows are matched on exact balance rather
    than notional, so floating-point error cannot cause a reconciliation break.
    """
    status = when(col(ASSET) + col(LOAN) > 0, INCLUDED).otherwise(IGNORED)
    ledger_df = repeat_rows(_count_entries_by_side(holdings), LEDGER)
    return ledger_df.select(*ENTRY_COLUMNS, status.alias("status"))


def unmatched_entries(holdings: Holdings) -> DataFrame:
    """Return the asset and loan entries that have no matching ledger row.

    They show where the book and ledger rules disagree, such as a loan in an aliased currency or a
    liability assigned to both books.
    """
    unmatched_df = _count_entries_by_side(holdings).where(col(LEDGER) == 0)
    return repeat_rows(
        unmatched_df.unpivot(ENTRY_COLUMNS, [ASSET, LOAN], "book", "rows"), "rows"
    )


def find_one_sided_entries(holdings: Holdings) -> DataFrame:
    """Return ignored ledger rows and :func:`unmatched_entries` by ``book``, in a single scan."""
    is_one_sided = (col(LEDGER) == 0) | (col(ASSET) + col(LOAN) == 0)
    one_sided_df = _count_entries_by_side(holdings).where(is_one_sided)
    return repeat_rows(
        one_sided_df.unpivot(ENTRY_COLUMNS, _SIDES, "book", "rows"), "rows"
    )


def summarize_by_status(classified_df: DataFrame) -> DataFrame:
    """Compute the included notional, ignored notional and ignored row count per day."""
    is_ignored = col("status") == IGNORED
    notional = col("notional")
    return classified_df.groupBy("date_utc").agg(
        deterministic_sum(when(~is_ignored, notional)).alias("included_notional"),
        deterministic_sum(when(is_ignored, notional)).alias("ignored_notional"),
        count_if(is_ignored).alias("ignored_count"),
    )


def view_buckets(holdings: Holdings) -> DataFrame:
    """Sum assets, loans and unrealized P&L for four holdings views, per endpoint and in total.

    ``report`` is the balance summary, ``recomputed`` its books without the account map, ``ledger``
    the ledger without exclusions, and ``feeds`` the venue balances at midnight. The last three have
    no cash data, so the day's bank rows and the report's broker row are added to them.
    """
    books = holdings.books
    marks_df = holdings.marks
    calendar = holdings.calendar
    noncash_views = ("ledger", "recomputed", "feeds")
    mapped = col("endpoint")
    derived = endpoint_of("account")

    cash_df = with_account_map(build_cash_entries(holdings), books.account_config)
    entries_df = with_account_map(_sum_by_sign(holdings), books.account_config)
    entries_df = _expand_to_views(
        entries_df,
        "date_utc",
        "book",
        ledger=derived,
        report=mapped,
        recomputed=derived,
    )
    feeds_df = balances_at(books.balance_feeds, calendar, UTC_MIDNIGHT)
    banks_df = normalize_bank_balances(books.bank_balances).where(
        calendar.contains("balance_date")
    )

    unpriced_df = union_by_name(
        entries_df.where((col("book") == LEDGER) == (col("view_name") == "ledger")),
        _expand_to_views(feeds_df, "report_day", feeds=mapped),
        _expand_to_views(
            banks_df,
            "balance_date",
            **dict.fromkeys(noncash_views, lit(CASH_ACCOUNTS["bank"])),
        ),
    )
    valued_df = union_by_name(
        value_at_marks(unpriced_df, marks_df, "report_day"),
        _expand_to_views(
            cash_df, "date_utc", **dict.fromkeys(("report", *noncash_views), mapped)
        ).where(
            (col("view_name") == "report") | (col("account") == CASH_ACCOUNTS["broker"])
        ),
    )
    return sum_by_bucket(valued_df, ["report_day", "view_name"])


def sum_by_bucket(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum notional into assets, loans and unrealized P&L, per endpoint and in total."""
    notional = col("notional")
    unrealized = is_unrealized()
    buckets_df = rows.groupingSets([[*keys, "endpoint"], keys], *keys, "endpoint").agg(
        (grouping("endpoint") == 1).alias("is_total"),
        total(notional, ~unrealized & (notional > 0)).alias("assets"),
        total(notional, ~unrealized & (notional < 0)).alias("loans"),
        total(notional, unrealized).alias("unrealized"),
    )
    return buckets_df.select(
        *keys,
        "is_total",
        null_to_empty("endpoint").alias("endpoint"),
        "assets",
        "loans",
        "unrealized",
        (col("assets") + col("loans") + col("unrealized")).alias("notional"),
    )


def feed_breaks(holdings: Holdings) -> DataFrame:
    """Compare ledger balances with feed balances at midnight UTC, per day, account and currency.

    Accounts that have never had a feed are excluded. The two sides are unioned and aggregated,
    which is equivalent to a full outer join but needs only one shuffle.
    """
    books = holdings.books
    key = ["report_day", "account", "currency"]
    nonzero_df = books.eod_balances.where(
        holdings.period.includes("date_utc") & (col("balance") != 0)
    )
    ledger_df = nonzero_df.select(
        col("date_utc").alias("report_day"),
        "account",
        upper("currency").alias("currency"),
        col("balance").alias("booked"),
    )
    feeds_df = balances_at(books.balance_feeds, holdings.calendar, UTC_MIDNIGHT)
    ledger_balance = col("ledger_balance")
    feed_balance = col("feed_balance")
    status = (
        when(feed_balance.isNull(), "ledger_only")
        .when(ledger_balance.isNull(), "feed_only")
        .when(
            F.abs(add_money(ledger_balance, -feed_balance)) < MATCH_TOLERANCE, "match"
        )
        .otherwise("break")
    )
    return (
        union_by_name(ledger_df, feeds_df.select(*key, "balance"))
        .groupBy(*key)
        .agg(
            F.sum("booked").alias("ledger_balance"),
            F.sum("balance").alias("feed_balance"),
        )
        .transform(keep_listed, books.balance_feeds, ["account"])
        .withColumn("status", status)
    )


def _count_entries_by_side(holdings: Holdings) -> DataFrame:
    """Value each distinct entry and count its occurrences in the ledger and each book, in one scan.

    The custody wallets are first aggregated into one entry, in both the ledger and the asset book.
    """
    book, balance = col("book"), col("balance")
    needs_rollup = (col("account") == VAULT) & (book != LOAN)
    is_rolled_up = col("rolled_book").isNotNull()
    return (
        book_entries(holdings.books, holdings.period, _SIDES, label_ledger=True)
        .withColumns(
            {
                "rolled_book": when(needs_rollup, book),
                "single": when(~needs_rollup, balance),
            }
        )
        .groupBy(*ENTRY_KEY, "rolled_book", "single")
        .agg(
            F.sum(when(needs_rollup, balance)).alias("summed"),
            *(count_if(book == side).alias(side) for side in _SIDES),
        )
        .groupBy(*ENTRY_KEY, coalesce("single", "summed").alias("balance"))
        .agg(
            *(F.sum(_cap_at_one_if(is_rolled_up, side)).alias(side) for side in _SIDES)
        )
        .transform(value_at_marks, holdings.marks, "date_utc")
    )


def _cap_at_one_if(condition: Column, count_col: str) -> Column:
    return least(count_col, when(condition, 1))


def _sum_by_sign(holdings: Holdings) -> DataFrame:
    """Pre-aggregate the ledger and both books in one scan, by sign so that no row changes bucket.

    Custody wallet assets are netted regardless of sign, to match the report.
    """
    is_netted = (col("account") == VAULT) & (col("book") == ASSET)
    extra_keys = [
        when(is_netted, struct("source", "as_of_utc")),
        when(~is_netted, col("balance") > 0),
    ]
    return (
        book_entries(holdings.books, holdings.period, _SIDES)
        .groupBy("date_utc", "book", "account", "currency", "balance_type", *extra_keys)
        .agg(F.sum("balance").alias("balance"))
    )


def _expand_to_views(
    rows: DataFrame, day: str, *extra_cols: str, **endpoints: Column
) -> DataFrame:
    """Explode each row into one row per view, using that view's endpoint expression."""
    views = [
        struct(lit(view).alias("view_name"), endpoint.alias("endpoint"))
        for view, endpoint in endpoints.items()
    ]
    amount_cols = (
        ["notional"] if "notional" in rows.columns else ["currency", "balance"]
    )
    columns = [
        col(day).alias("report_day"),
        "account",
        "balance_type",
        *amount_cols,
        *extra_cols,
    ]
    return rows.select(inline(array(*views)), *columns)


def reconciliation_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bucket totals for the report, recomputed books, ledger and feeds."""
    return view_buckets(Holdings(Books(spark, data_dir)))


def reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of the ledger rows that the report includes and ignores."""
    return summarize_by_status(classify_ledger(Holdings(Books(spark, data_dir))))


def report_only_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset and loan entries that have no matching ledger row."""
    return unmatched_entries(Holdings(Books(spark, data_dir)))


def feed_vs_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the venue feeds at midnight UTC each day."""
    return feed_breaks(Holdings(Books(spark, data_dir)))
