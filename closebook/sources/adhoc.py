"""Parameterised ad hoc SQL queries over the firm's tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.instruments import DERIVATIVE_TYPES
from closebook.plans.trading.eod import BACKTEST_START
from closebook.sources.books import Books
from closebook.sources.schemas import SCHEMAS

# Larger results should be written to files rather than collected to the driver.
MAX_FETCHED_ROWS = 100_000

# Daily derivatives activity per venue: turnover at closing prices, and open positions.
VENUE_ACTIVITY_SQL = """
WITH contracts AS (
    SELECT endpoint, symbol
    FROM instruments
    GROUP BY endpoint, symbol
    HAVING array_contains(:instrument_types, max_by(instrument_type, id))
), closes AS (
    SELECT mark_date AS trade_date, endpoint, symbol, min_by(price, mark_id) AS price
    FROM daily_marks
    WHERE source = 'venue'
    GROUP BY mark_date, endpoint, symbol
), activity AS (
    SELECT trade_date, endpoint, symbol, count(*) AS fill_count,
           sum(last_fill_quantity / 1e9) AS quantity, 0 AS open_entries
    FROM fills
    WHERE market = 'crypto' AND trade_date >= :first_day
    GROUP BY trade_date, endpoint, symbol
    UNION ALL
    SELECT trade_date, endpoint, symbol, 0, 0, count(*)
    FROM trading_eod
    WHERE entry_type = 'BALANCE' AND amount <> 0 AND trade_date >= :first_day
    GROUP BY trade_date, endpoint, symbol
), ledger AS (
    SELECT date_utc AS trade_date, substring_index(account, '-', 1) AS endpoint,
           count(*) AS ledger_rows
    FROM eod_balances
    WHERE date_utc >= :first_day
    GROUP BY 1, 2
), venues AS (
    SELECT trade_date, endpoint, sum(fill_count) AS fill_count,
           coalesce(sum(quantity * price), 0) AS turnover, sum(open_entries) AS open_entries
    FROM activity
    JOIN contracts USING (endpoint, symbol)
    LEFT JOIN closes USING (trade_date, endpoint, symbol)
    GROUP BY trade_date, endpoint
)
SELECT trade_date, endpoint, fill_count, turnover, open_entries,
       coalesce(ledger_rows, 0) AS ledger_rows
FROM venues LEFT JOIN ledger USING (trade_date, endpoint)
"""


def run_sql(books: Books, sql: str, **parameters: Any) -> DataFrame:
    """Run SQL over the firm's tables, registering each referenced table as a temporary view.

    ``:name`` markers are bound to ``parameters`` as typed values, never interpolated. A list, tuple
    or set is bound as an array, for use as in ``array_contains(:clients, client)``.
    """
    for table in set(SCHEMAS) & set(re.findall(r"\w+", sql.lower())):
        getattr(books, table).createOrReplaceTempView(table)
    sql_args = {
        k: list(v) if isinstance(v, tuple | set) else v for k, v in parameters.items()
    }
    return books.spark.sql(sql, args=sql_args)


def collect_as_list(
    df: DataFrame, max_rows: int = MAX_FETCHED_ROWS
) -> tuple[list[str], list[list]]:
    """Collect the column names and rows. Raise rather than truncate beyond ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; write it to files instead"
        )
    return df.columns, [list(row) for row in rows]


def collect_as_dict(
    df: DataFrame,
    key: str | Sequence[str] | None = None,
    max_rows: int = MAX_FETCHED_ROWS,
) -> dict[Any, dict[str, Any]]:
    """Collect a small DataFrame as records keyed by ``key``, or by row index if it is omitted.

    For duplicate keys only the last row is kept, so sort the input if keys are not unique.
    """
    columns, rows = collect_as_list(df, max_rows)
    records = [dict(zip(columns, row)) for row in rows]
    if key is None:
        return dict(enumerate(records))
    if isinstance(key, str):
        return {record[key]: record for record in records}
    return {tuple(record[name] for name in key): record for record in records}


def collect_by_instrument(
    df: DataFrame, max_rows: int = MAX_FETCHED_ROWS
) -> dict[str, dict[str, Any]]:
    """Collect records keyed by upper-cased ``instrument``, or ``symbol`` without that column."""
    key = "instrument" if "instrument" in df.columns else "symbol"
    records = collect_as_dict(df, max_rows=max_rows).values()
    return {
        record[key].upper(): record for record in records if record[key] is not None
    }


def adhoc_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily derivatives activity per venue, binding a date and a list as parameters."""
    return run_sql(
        Books(spark, data_dir),
        VENUE_ACTIVITY_SQL,
        first_day=BACKTEST_START,
        instrument_types=DERIVATIVE_TYPES,
    )
