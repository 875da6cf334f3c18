"""USD cross rates for holdings that the daily marks leave unpriced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper

from closebook.operators.paths import find_paths_to
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.instruments import with_definition
from closebook.plans.valuation.controls import unpriced_holdings
from closebook.plans.valuation.holdings import Holdings
from closebook.sources.books import Books

USD = "USD"


def build_spot_rate_edges(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Build edges with the exchange ``rate`` from ``currency`` to ``other`` per ``mark_date``.

    The rate is the spot pair's mean closing price across venues. If the inverse pair is not
    quoted, the reverse edge uses the reciprocal.
    """
    closing_prices = books.during(period, "daily_marks").where(
        "source = 'venue' AND price > 0"
    )
    term_cols = ["instrument_type", "symbol_root", "currency_quote"]
    quotes = (
        with_definition(closing_prices, books.instruments, term_cols, how="inner")
        .withColumns({"base": upper("symbol_root"), "quote": upper("currency_quote")})
        .where(
            "instrument_type = 'SPOT' AND base <> '' AND quote <> '' AND base <> quote"
        )
    )
    stack_expr = "stack(2, base, quote, true, quote, base, false) AS (currency, other, as_quoted)"
    rate_expr = "coalesce(avg(price) FILTER (WHERE as_quoted), 1 / avg(price))"
    edges = quotes.selectExpr("mark_date", "price", stack_expr)
    return edges.groupBy("mark_date", "currency", "other").agg(
        expr(rate_expr).alias("rate")
    )


def cross_rates(
    books: Books, period: Period = ALL_DAYS, target_currency: str = USD
) -> DataFrame:
    """Compute daily rates for every currency connected to ``target_currency`` by spot pairs.

    Each conversion incurs a spread, so ``path`` has the fewest hops, with ties broken by currency
    name. Quotes are not carried forward to later days.
    """
    edges = build_spot_rate_edges(books, period).toDF(
        "mark_date", "node", "neighbour", "factor"
    )
    return find_paths_to(edges, ["mark_date"], target_currency).toDF(
        "mark_date", "currency", "path", "rate"
    )


def recovered_values(holdings: Holdings) -> DataFrame:
    """Return every cross rate with the currency's ``unpriced_balance`` and its USD notional.

    Unpriced currencies with no conversion path are included with a null rate.
    """
    rates = cross_rates(holdings.books, holdings.period).withColumnRenamed(
        "rate", "usd_rate"
    )
    unpriced = (
        unpriced_holdings(holdings)
        .where(col("currency") != USD)
        .groupBy(col("date_utc").alias("mark_date"), "currency")
        .agg(F.sum("balance").alias("unpriced_balance"))
    )
    joined = rates.join(unpriced, ["mark_date", "currency"], "full")
    return joined.withColumn(
        "recovered_notional", col("unpriced_balance") * col("usd_rate")
    )


def cross_rate_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive USD cross rates from spot pairs and use them to value unpriced holdings."""
    return recovered_values(Holdings(Books(spark, data_dir)))
