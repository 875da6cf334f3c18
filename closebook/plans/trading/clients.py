"""Trading client positions. Each client represents one strategy's book."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, upper

from closebook.functions.amounts import from_nano, total
from closebook.operators.joins import flag_listed, keep_listed
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.eod import BOOK_KEY, to_whole_units, net_balances
from closebook.plans.trading.fills import crypto_fills
from closebook.sources.books import Books, select_rules

# Clients with this prefix trade; the others hedge, fund or hold inventory.
TRADING_CLIENT_PREFIX = "CC_T"


def reportable_positions(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return exact positions for trading clients, excluding stale clients and accounts.

    The client must have traded that day. The account must appear in that day's fills or ledger
    (the two systems track different sets of accounts), or be listed as an ``extra_account``.
    """
    in_period = period.includes("trade_date")
    is_trading_client = col("client").startswith(TRADING_CLIENT_PREFIX)
    fills = crypto_fills(books.fills).where(in_period)
    ledger = books.eod_balances.where(period.includes("date_utc"))
    active_accounts = fills.select("trade_date", "account").union(
        ledger.select("date_utc", "account")
    )
    extra_accounts = select_rules(books.report_rules, "extra_account").toDF("account")
    return (
        net_balances(books.trading_eod.where(in_period & is_trading_client))
        .transform(
            keep_listed, fills.where(is_trading_client), ["trade_date", "client"]
        )
        .transform(flag_listed, active_accounts, ["trade_date", "account"], "in_use")
        .transform(flag_listed, extra_accounts, ["account"], "extra")
        .where(col("in_use") | col("extra"))
        .drop("in_use", "extra")
    )


def product_summary(positions: DataFrame) -> DataFrame:
    """Sum exact positions across clients by day, product, symbol, endpoint and account."""
    keys = ["trade_date", "product", "symbol", "endpoint", "account"]
    return to_whole_units(positions.groupBy(*keys).agg(F.sum("nano").alias("nano")))


def client_summary(
    positions: DataFrame, keys: Sequence[str] = ("trade_date", "client", "symbol")
) -> DataFrame:
    """Aggregate exact positions by ``keys`` into parallel ``products`` and ``positions`` arrays.

    The arrays hold one element per currency that the symbol is booked in.
    """
    per_product = to_whole_units(
        positions.groupBy(*keys, "product").agg(F.sum("nano").alias("nano"))
    )
    return (
        per_product.groupBy(*keys)
        .agg(sort_array(collect_list(struct("product", "position"))).alias("held"))
        .selectExpr(*keys, "held.product AS products", "held.position AS positions")
    )


def client_token_positions(
    trading_eod: DataFrame,
    fills: DataFrame,
    token: str,
    token_products: Sequence[str],
    cash_products: Sequence[str] = ("USD", "USDT"),
) -> DataFrame:
    """Pivot active clients' positions in symbols containing ``token`` to one column per product.

    ``client_net`` sums ``token_products`` across the client's symbols; 0 means hedged. Each window
    partition has only one row per matching symbol.
    """
    crypto_trades = crypto_fills(fills)
    positions = (
        net_balances(trading_eod.where(upper("symbol").contains(token.upper())))
        .transform(keep_listed, crypto_trades, ["trade_date", "client"])
        .transform(keep_listed, crypto_trades, ["trade_date", "account"])
    )
    keys = ["trade_date", "client", "symbol"]
    products = [*token_products, *cash_products]
    pivoted = positions.groupBy(*keys).agg(
        *(
            total("nano", col("product") == name).alias(f"_{i}")
            for i, name in enumerate(products)
        )
    )
    token_total = reduce(add, (col(f"_{i}") for i in range(len(token_products))))
    client_net = F.sum(token_total).over(Window.partitionBy("trade_date", "client"))
    return pivoted.select(
        *keys,
        *(from_nano(f"_{i}").alias(name.lower()) for i, name in enumerate(products)),
        from_nano(client_net).alias("client_net"),
    )


def trading_book_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading clients' product positions by account to help find hedge mismatches."""
    return client_summary(reportable_positions(Books(spark, data_dir)), BOOK_KEY)


def token_strategy_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily LINK strategy positions with each client's net across LINK and ZLINK."""
    books = Books(spark, data_dir)
    return client_token_positions(
        books.trading_eod, books.fills, "LINK", ["LINK", "ZLINK"]
    )
