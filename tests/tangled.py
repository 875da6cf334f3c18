"""Generate fuzzed source tables from small pools of edge-case values to force frequent collisions.

Names differ only by case, timestamps fall on window boundaries and DST transitions, keys tie, and
labels collide with the row labels that the reports generate.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closebook.sources.books import table_path
from tests.made_up import NON_NULLABLE_COLUMNS, march

DAYS = [
    *map(march, (7, 8, 8, 9, 10, 10, 11, 18)),
    date(2024, 11, 3),
    date(2099, 12, 31),
]
CHICAGO_TIMES = (
    "00:00 01:30 02:30 12:59:59 13:00 15:00 15:55 16:00 16:05 16:10 18:05 19:05 23:59"
)
UTC_TIMES = "00:00 04:00 05:00 06:25 07:30 20:54 20:59 21:00 21:02 21:10 22:00 22:00:01"
ACCOUNTS = [
    "X-1",
    "x-1",
    "LEND-X-1",
    "LEND",
    "B",
    "B Margin Loan",
    "é Loan",
    "VAULT",
    "CASH",
    "",
]
CLIENTS = ["CC_T1", "CC_T2", "CCXT3", "cc_t1"]
COINS = [
    "BTC",
    "BTC",
    "btc",
    "ETH",
    "SOL",
    "USD",
    "USDT",
    "OLD",
    "LINK",
    "ZLINK",
    "A-Swap",
]
SYMBOLS = ["BTCH4", "btch4", "ETHM4", "LINKUSD", "X"]
ENDPOINTS = ["X", "MERF"]
BALANCE_TYPES = [
    "",
    "Balance",
    "Unrealized",
    "UNREALIZED",
    "Margin Loan",
    "margin loan",
    "Wallet",
]
PRICES = [0.0, 0.5, 1.0, 2.0, 3.0, 8.0, -1.0]
AMOUNTS = [Decimal(text) for text in ("0", "1", "-1", "2.5", "-0.25", "4096")]
SHAPES = "spot margin wallet typed typed futures swap equity vault other".split()
SYMBOL_MAPS = (
    """long_positions short_positions long_positions_notional short_positions_notional
                 long_unrealized_pnls short_unrealized_pnls mark_prices""".split()
)


def write_fuzzed_tables(sample_dir: str, target_dir: Path, seed: int = 0) -> None:
    """Write fuzzed data for every source table, using the schemas in ``sample_dir``."""
    rng = random.Random(seed)
    choice = rng.choice

    def write_table(
        name: str, num_rows: int, /, **columns: Sequence | Callable
    ) -> None:
        def sample_value(column: str, values: Sequence | Callable) -> object:
            if column not in NON_NULLABLE_COLUMNS[name].split() and rng.random() < 0.1:
                return None
            return values() if callable(values) else choice(values)

        rows = [
            {c: sample_value(c, values) for c, values in columns.items()}
            for _ in range(num_rows)
        ]
        schema = pq.read_schema(table_path(sample_dir, name))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(target_dir, name))

    def generate_symbol_map() -> str:
        numbers = ['"1"', '"-1"', '"2.5e1"', '"0"', "NULL"]
        entries = [f'"{s}"{choice(["=>", " => "])}{choice(numbers)}' for s in SYMBOLS]
        return ", ".join(rng.sample(entries, choice(range(4))))

    def generate_loan_terms() -> dict:
        terms = {
            "token": COINS,
            "principal": PRICES,
            "rate": [0.25],
            "basis": [0, 256, 512],
        }
        terms |= {"first_day": DAYS[:6], "interest_paid": [None, 1.0]}
        return {name: choice(values) for name, values in terms.items()}

    chicago_timestamps = _make_timestamps(CHICAGO_TIMES)
    utc_timestamps = _make_timestamps(UTC_TIMES)
    trade_columns = {
        "client": CLIENTS,
        "account": ACCOUNTS[:4],
        "endpoint": ENDPOINTS,
        "symbol": SYMBOLS,
    }
    write_table(
        "fills",
        300,
        **trade_columns,
        tid=range(200),
        feed=["live", "backfill", "backfill", "manual"],
        market=["crypto", "futures", "other"],
        side=["S", "B", "s"],
        last_fill_quantity=[0, 1, 2, 10**9],
        last_fill_price=PRICES,
        fill_time=chicago_timestamps,
        trade_date=DAYS[1:],
        insert_time=[
            *chicago_timestamps[:3],
            datetime(2024, 3, 10),
            datetime(2024, 3, 12, 23, 59),
        ],
        liquidity_flag=["T"],
    )
    write_table(
        "trading_eod",
        4000,
        **trade_columns,
        trade_date=DAYS,
        trader=["a", "b"],
        product=COINS,
        entry_type=["BALANCE"] * 6
        + ["PNL", "FEE", "FUNDING", "QUANTITY/PRICE", "balance"],
        amount=[0, 10, -10, 11, 10**9, -(10**9), 2**63 - 1],
    )
    write_table(
        "eod_balances",
        900,
        account=[*ACCOUNTS, "unknown"],
        balance=AMOUNTS,
        balance_type=BALANCE_TYPES,
        currency=COINS,
        date_utc=DAYS,
        as_of_utc=utc_timestamps[:1],
        seconds_from_00utc=[0, 79259, 79260],
    )
    write_table(
        "balance_feeds",
        2500,
        account=ACCOUNTS[:5],
        endpoint=ENDPOINTS,
        shape=SHAPES,
        currency=COINS[1:4],
        sub_key=["", "exchange", "Unrealized"],
        **dict.fromkeys(["amount", "locked", "unrealized"], AMOUNTS),
        as_of=[ts for ts in chicago_timestamps if ts.day != 18 or ts.hour < 13],
    )
    write_table(
        "position_snapshots",
        500,
        account=ACCOUNTS[:5],
        exchange=["Venue", "VENUE", "other"],
        snapshot_time=chicago_timestamps,
        **dict.fromkeys(SYMBOL_MAPS, generate_symbol_map),
    )
    write_table(
        "bank_balances",
        30,
        id=count().__next__,
        bank_account=["B", "CASH"],
        currency=["USD", "usd", "BTC"],
        balance=AMOUNTS,
        trade_date=["20240308", "20240310", "20240311", "20240230", "2024-3-9"],
        insert_time=chicago_timestamps,
        source=["api"],
    )
    write_table(
        "price_ticks",
        4000,
        symbol=COINS[:5] + SYMBOLS[:3],
        feed=["index"] * 40 + ["venue", "futures", "option"] * 10 + ["settlement"],
        endpoint=ENDPOINTS,
        tick_time=utc_timestamps,
        price=PRICES,
        strike=[60000.0, 60001.0],
        expiration=utc_timestamps[::12],
        delta=[0.03, 0.04, 0.3, 0.5, 0.7, 0.96],
        mark_iv=PRICES,
    )
    write_table(
        "account_config",
        len(ACCOUNTS),
        account=iter(ACCOUNTS).__next__,
        source_table=["t", ""],
        asset_label=[*ACCOUNTS, "VAULT", "VAULT", "no-row"],
        loan_label=[*ACCOUNTS, "no-row"],
        split_rule=["by_type", "by_sign", "no_wallet", "other"],
        lender_code=["X", "X", "denied"],
        account_type=["ASSET", "EXCHLOAN", "FUND"],
        endpoint=[*ENDPOINTS, ""],
        nav_section=["exchange", "other", "loan", "strategy", "bank"],
        strategy=["B", "carry", None],
        line_no=range(3),
        alert_muted=[True, False],
        loan_terms=generate_loan_terms,
    )
    write_table(
        "instruments",
        40,
        id=count().__next__,
        **dict.fromkeys(["symbol", "symbol_exch"], SYMBOLS),
        **dict.fromkeys(
            ["symbol_root", "currency_quote", "currency_settlement"], COINS[:4]
        ),
        currency_position=["", "BTC"],
        exchange=["Venue", "venue"],
        endpoint=ENDPOINTS,
        instrument_type=["SPOT", "SWAP", "FUTURE", "swap"],
        expiration_time=_make_timestamps("00:00 16:00"),
        is_linear=[-1, 0, 1],
        is_active=[0, 1, 1, 2],
        qty_multiplier=[0.0, 1e9],
    )
    write_table(
        "daily_marks",
        700,
        mark_id=count().__next__,
        source=[
            "aggregator",
            "aggregator",
            "desk",
            "desk",
            "venue",
            "venue",
            "settlement",
        ],
        mark_date=DAYS[:-2],
        symbol=COINS + SYMBOLS,
        endpoint=ENDPOINTS,
        price=PRICES,
        name=["Coin", "Coin", "denied"],
        cap_rank=range(3),
    )

    rules = [
        *product(["currency_alias", "mark_alias"], ["OLD", "ZLINK", "ETH"]),
        *product(["denied_name", "denied_lender"], ["denied"]),
        *product(["endpoint_exchange", "fixed_cash"], ENDPOINTS),
        ("extra_account", "LEND"),
        ("expiry_override", "H4"),
    ]
    next_kind, next_name = (iter(column).__next__ for column in zip(*rules))
    dates = {"start_date": DAYS[:4], "end_date": DAYS[2:]}
    write_table(
        "report_rules",
        len(rules),
        kind=next_kind,
        name=next_name,
        target=COINS,
        amount=PRICES,
        **dates,
    )

    files = _generate_inbox_files(rng)
    next_name = iter(files).__next__
    next_content = iter(files.values()).__next__
    write_table(
        "inbox_files",
        len(files),
        file_name=next_name,
        arrived_at=utc_timestamps[:2],
        content=next_content,
    )


def _make_timestamps(times_of_day: str) -> list[datetime]:
    return [
        datetime.combine(d, time.fromisoformat(t))
        for d in DAYS
        for t in times_of_day.split()
    ]


def _generate_inbox_files(rng: random.Random) -> dict[str, str]:
    def generate_csv(num_rows: int, columns: dict[str, str]) -> str:
        rows = [
            [rng.choice(options.split("|")) for options in columns.values()]
            for _ in range(num_rows)
        ]
        lines = [",".join(row[: rng.choice([0, 2] + [9] * 10)]) for row in rows]
        return rng.choice(["\n", "\r\n"]).join([",".join(columns), *lines])

    statement_columns = {"RECORD": "M|M|D|m", "TOTAL EQUITY": "1| 2.5 |-4|1e1|"}
    curve_columns = {
        "Type": "Bond|Deposit|bond",
        "Maturity Date": "2024-03-10|2024-09-30|2031-08-31|2025-02-29",
        "Adjusted YTM": "0.01|-0.002|0|1%",
    }
    change_columns = {
        "op": "I|I|U|U|U|D|i",
        "ID": "7|-8.9|9|x",
        "bank_account": "B|CASH|new",
        "currency": "USD|usd|BTC|TOO LONG!",
        "trade_date": "20240308|20240310",
        "balance": "1|-0.0000000005|x|",
        "revision": "0|255.5|-0.5|256|",
    }
    files = {}
    for name, day in product(["B", "a_b", ""], DAYS):
        files[f"broker/{name}_{day:%Y%m%d}.CSV"] = generate_csv(2, statement_columns)
        files[f"curves/{name}_{day}.csv"] = generate_csv(8, curve_columns)
        extra_columns = rng.choice(
            [{}, {"source": "desk|"}, {"Source": "a"}, {"OP": "I"}]
        )
        files[f"changes/{name}{day}.csv"] = generate_csv(
            12, change_columns | extra_columns
        )
    return files
