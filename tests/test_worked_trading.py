"""Test the trading reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.made_up import at, march, make_records

N = 10**9
DAY = march(4)
BOOK = {
    "trade_date": DAY,
    "client": "CC_T1",
    "endpoint": "V",
    "account": "A",
    "symbol": "X",
}


def entries(columns, *rows, **overrides):
    return make_records(
        columns,
        *rows,
        **(BOOK | {"entry_type": "BALANCE", "product": "BTC"} | overrides),
    )


def fills(columns, *rows, **overrides):
    defaults = BOOK | {
        "market": "crypto",
        "feed": "backfill",
        "insert_time": at(9, "00:00"),
    }
    return make_records(columns, *rows, **(defaults | overrides))


def listings(columns, *rows, **overrides):
    defaults = {
        "endpoint": "V",
        "symbol": "X",
        "instrument_type": "SWAP",
        "is_active": 1,
    }
    return make_records(columns, *rows, **(defaults | overrides))


def closes(columns, *rows, **overrides):
    defaults = {"source": "venue", "endpoint": "V", "symbol": "X", "mark_date": DAY}
    return make_records(columns, *rows, **(defaults | overrides))


def test_pnl_by_type_excludes_negligible_amounts_and_zero_balance_accounts(report):
    result_df = report(
        "client_pnl_by_type",
        trading_eod=entries(
            "account amount entry_type product endpoint",
            ("A", 5),
            ("A", 6, "BALANCE", "USD"),
            ("A", 2 * N, "PNL", "USDT"),
            ("A", 2 * N, "PNL", "USDT"),
            ("A", None, "FEE"),
            ("dust", -10),
            ("zero", N),
            ("absent", N, "BALANCE", "BTC", "MERF"),
        ),
        eod_balances=make_records(
            "account balance", ("A", -1), ("dust", 1), ("zero", 0), date_utc=DAY
        ),
    )
    currency_columns = ["position_currency", "pnl_currency"]
    assert_rows_equal(
        result_df.selectExpr(
            "account", *currency_columns, "eod_position * 1e9", "pnl", "fee"
        ),
        [("A", "USD", "USDT", 11.0, 4.0, 0.0), ("absent", "BTC", "", 1e9, 0.0, 0.0)],
    )


def test_attribution_uses_active_contract_backfill_feed_and_mean_closing_price(report):
    result_df = report(
        "client_pnl_attribution",
        trading_eod=entries("symbol amount", ("X", 2 * N), ("CASH", 3 * N), ("OLD", N)),
        instruments=listings(
            "id symbol expiration_time is_active",
            (1, "X", at(4, "00:00:01")),
            (2, "X", at(1, "00:00"), 0),
            (3, "OLD", at(4, "00:00")),
        ),
        fills=fills(
            "tid side last_fill_quantity feed",
            (1, None, N),
            (1, None, N),
            (2, "S", 5 * N),
            (3, "S", None),
            (4, "B", N, "live"),
        ),
        daily_marks=closes(
            "price endpoint source",
            (10,),
            (30, "W", "settlement"),
            (None,),
            (99, None, "desk"),
        ),
    )
    columns = "symbol instrument_type txn_count long_quantity short_quantity closing_price notional"
    assert_rows_equal(
        result_df.select(*columns.split()),
        [
            ("X", "SWAP", 3, 2.0, -5.0, 20.0, 40.0),
            ("CASH", "", None, None, None, None, 3.0),
        ],
    )


def test_token_slice_nets_client_positions_across_symbols(report):
    result_df = report(
        "token_strategy_slice",
        trading_eod=entries(
            "symbol product amount account",
            ("link-usd", "LINK", 3 * N),
            ("link-usd", "USD", -30 * N),
            ("link-usd", "BTC", N),
            ("LINKSWAP", "ZLINK", -2 * N),
            ("LINKSWAP", "ZLINK", 9 * N, "idle"),
            ("BTCUSD", "LINK", N),
        ),
        fills=fills("tid", (1,)),
    )
    assert_rows_equal(
        result_df.drop("trade_date", "client"),
        [
            ("link-usd", 3.0, 0.0, -30.0, 0.0, 1.0),
            ("LINKSWAP", 0.0, -2.0, 0.0, 0.0, 1.0),
        ],
    )


def test_product_summary_keeps_offsetting_clients_and_drops_inactive_names(report):
    result_df = report(
        "trading_product_summary",
        trading_eod=entries(
            "client account amount",
            ("CC_T1", "A", N),
            ("CC_T2", "A", -N),
            ("CC_T3", "A", 7 * N),
            ("cc_t4", "A", 7 * N),
            ("CC_T1", "ledger", 2 * N),
            ("CC_T1", "extra", 3 * N),
            ("CC_T1", "stale", 4 * N),
        ),
        fills=fills(
            "client market", ("CC_T1",), ("CC_T2",), ("CC_T3", "futures"), ("cc_t4",)
        ),
        eod_balances=make_records(
            "account date_utc", ("ledger", DAY), ("stale", march(3))
        ),
        report_rules=make_records("kind name", ("extra_account", "extra")),
    )
    assert_rows_equal(
        result_df.select("account", "position"),
        [("A", 0.0), ("ledger", 2.0), ("extra", 3.0)],
    )


@pytest.fixture
def universe():
    return {
        "trading_eod": entries(
            "symbol amount account",
            ("X", 6 * N),
            ("S", N),
            ("NEW", N),
            ("OLD", N),
            ("FLAT", N),
            ("FLAT", -N, "B"),
        ),
        "instruments": listings(
            "id symbol qty_multiplier currency_position expiration_time instrument_type",
            (1, "X", 1, "ETH", at(1, "00:00")),
            (2, "X", 2 * N, "", None),
            (3, "S", 0, "SOL", at(4, "00:00:00.000001"), "SPOT"),
            (4, "OLD", 1, "ETH", at(4, "00:00")),
            currency_settlement="USD",
        ),
        "daily_marks": closes(
            "mark_id mark_date price symbol source",
            (1, date(2019, 12, 31), 1),
            (2, date(2020, 1, 1), 2),
            (3, DAY, None),
            (4, DAY, 4),
            (5, march(5), 5),
            (6, DAY, 6, "NEW"),
            (7, DAY, 7, "S", "desk"),
        ),
    }


def test_instrument_positions_use_current_unexpired_definition(report, universe):
    assert_rows_equal(
        report("eod_instrument_positions", **universe)
        .where("account = 'A'")
        .select("symbol", "kind", "position", "underlying"),
        [
            ("X", "derivative", 3.0, "USD"),
            ("S", "spot", None, "SOL"),
            ("NEW", "unknown", None, None),
            ("FLAT", "unknown", None, None),
        ],
    )


def test_backtest_universe_uses_firmwide_net_positions(report, universe):
    result_df = report("backtest_symbols", **universe).select("symbol", "instrument_id")
    assert_rows_equal(result_df, [("X", 2), ("S", 3), ("NEW", None)])


def test_price_history_spans_2020_to_report_date_and_keeps_nulls_and_duplicates(
    report, universe
):
    result_df = report("backtest_price_history", **universe).select(
        "mark_id", "kind", "closing_price"
    )
    assert_rows_equal(
        result_df,
        [(2, "derivative", 2.0), (3, "derivative", None), (4, "derivative", 4.0)],
    )


def test_backtest_skips_missing_prices_and_measures_drawdown_from_zero(report):
    prices = [
        (1, 1, 10),
        (2, 2, 0),
        (3, 2, 8),
        (4, 2, 99),
        (5, 3, None),
        (6, 4, 11),
        (7, 5, 10),
    ]
    result_df = report(
        "backtest_client_pnl",
        trading_eod=entries(
            "trade_date amount product",
            (march(1), N),
            (march(5), 2 * N),
            (march(5), -20 * N, "USD"),
            (march(2), -N),
        ),
        instruments=listings("id symbol_root", (1, "BTC")),
        daily_marks=closes(
            "mark_id mark_date price",
            *((mark_id, march(day), price) for mark_id, day, price in prices),
        ),
    )
    assert_rows_equal(
        result_df.drop("client"),
        [(march(5), 3, 0.0, -4.0, 4.0), (march(2), 1, 2.0, 2.0, 0.0)],
    )


def test_realized_pnl_closes_lots_fifo_and_handles_position_reversal(report):
    trades = [
        (2, 1, "09:00", "B", 2, 20),
        (1, 1, "09:00", None, 3, 10),
        (3, 1, "11:30", "S", 1, 15),
        (4, 2, "08:00", "S", 6, 30),
        (5, 3, "08:00", "S", 1, 40),
        (6, 5, "08:00", "B", 3, 35),
        (7, 6, "08:00", "B", 1, None),
        (8, 6, "08:00", "B", 1, 1),
    ]
    rows = fills(
        "tid trade_date fill_time side last_fill_quantity last_fill_price",
        *(
            (tid, march(day), at(day, time), side, qty * N, price)
            for tid, day, time, side, qty, price in trades
        ),
    )
    cancelled_fill = rows[-1] | {
        "insert_time": at(10, "00:00"),
        "last_fill_quantity": 0,
    }
    result_df = report("realized_pnl_by_day", fills=[*rows, rows[0], cancelled_fill])
    assert_rows_equal(
        result_df.drop("market", "account", "symbol"),
        [
            (march(1), 1.0, 5.0, 4.0, 60.0),
            (march(2), 4.0, 60.0, -2.0, -60.0),
            (march(3), 0.0, 0.0, -3.0, -100.0),
            (march(5), 3.0, -5.0, 0.0, 0.0),
        ],
    )


def test_contract_catalog_selects_highest_id_among_eligible_rows(report):
    result_df = report(
        "contract_catalog",
        trading_eod=entries("trade_date", (DAY,), (march(9),)),
        instruments=listings(
            "id symbol expiration_time is_linear instrument_type",
            (1, "x", at(4, "00:00"), 1),
            (2, "X", at(3, "23:59:59"), 0),
            (3, "PERP", None, 1),
            (4, "S", at(1, "00:00"), None, "SPOT"),
            (5, "UNTYPED", at(9, "00:00"), 1, None),
            (6, None, at(9, "00:00"), 1),
            exchange="Venue",
            currency_position="BTC",
            currency_settlement="USD",
        ),
    )
    assert_rows_equal(
        result_df.select("symbol", "kind", "exchange", "underlying"),
        [("X", "derivative", "VENUE", "BTC"), ("S", "spot", "VENUE", "USD")],
    )


def test_filled_contracts_include_fill_time_range_and_status(report):
    early, late = at(1, "09:00"), at(4, "09:00")
    result_df = report(
        "filled_contract_details",
        fills=fills(
            "symbol fill_time",
            ("X", late),
            ("X", early),
            *((symbol, late) for symbol in "YZU"),
        ),
        instruments=listings(
            "id symbol expiration_time is_active",
            (1, "X", early),
            (2, "X", late),
            (3, "Y", early, 0),
            (4, "Z", None, None),
        ),
    )
    assert_rows_equal(
        result_df.drop(
            "endpoint", "instrument_type", "contract_size", "expiration_time"
        ),
        [
            ("X", 2, early, late, 2, "ok"),
            ("Y", 1, late, late, 3, "traded_after_expiry"),
            ("Z", 1, late, late, 4, "inactive"),
            ("U", 1, late, late, None, "undefined"),
        ],
    )


def test_traded_instruments_are_distinct_active_unexpired_listings_across_venues(
    report,
):
    result_df = report(
        "traded_instruments",
        trading_eod=entries("entry_type amount", ("FEE", 0), ("PNL", None)),
        instruments=listings(
            "id endpoint qty_multiplier expiration_time is_active",
            (1, "V", 1),
            (2, "V", 1),
            (3, "V", None),
            (4, "W", 1, at(4, "00:00:01")),
            (5, "expired", 1, at(4, "00:00")),
            (6, "inactive", 1, None, None),
        ),
    )
    assert_rows_equal(
        result_df.select("endpoint", "qty_multiplier"),
        [("V", 1.0), ("V", None), ("W", 1.0)],
    )


def test_active_names_flag_presence_in_each_source(report):
    result_df = report(
        "daily_active_names",
        fills=fills(
            "client account feed market",
            ("A", "A", "live"),
            (None, "B"),
            ("F", "F", "live", "futures"),
        ),
        eod_balances=make_records(
            "account balance", ("A", None), ("L", 0), date_utc=DAY
        ),
    )
    assert_rows_equal(
        result_df.drop("report_day"),
        [
            ("client", "A", True, False, False),
            ("account", "A", True, False, True),
            ("account", "B", False, True, False),
            ("account", "L", False, False, True),
        ],
    )


def test_counts_open_positions_for_inactive_names(report):
    result_df = report(
        "invalid_trading_names",
        trading_eod=entries(
            "client account amount product",
            ("idle", "A", 1),
            ("idle", "a", 1),
            ("idle", "a", -1, "USD"),
            ("flat", "A", 1),
            ("flat", "A", -1),
            ("null", "A", None),
        ),
        fills=fills(
            "client market trade_date",
            ("other",),
            ("idle", "futures"),
            ("idle", "crypto", march(3)),
        ),
    )
    assert_rows_equal(result_df, [(DAY, "client", "idle", 3), (DAY, "account", "a", 2)])


def test_backfill_keeps_zero_positions_and_uses_first_closing_price(report):
    result_df = report(
        "backfill_cash_positions",
        fills=fills(
            "trade_date side last_fill_quantity feed",
            (march(1), "B", 9 * N, "live"),
            (march(2), None, N),
            (march(2), None, N),
            (march(3), "B", 9 * N, "live"),
            (march(4), "S", 2 * N),
            (march(4), "S", None),
        ),
        daily_marks=closes(
            "mark_id mark_date price",
            (2, march(2), 7),
            (1, march(2), 5),
            (3, DAY, None),
            (4, DAY, 9),
        ),
    )
    assert_rows_equal(
        result_df.select("report_day", "position", "closing_price"),
        [(march(2), 2.0, 5.0), (march(3), 2.0, None), (DAY, 0.0, None)],
    )


def test_futures_net_positions_include_fill_at_exact_cutoff(report):
    result_df = report(
        "futures_net_positions",
        fills=fills(
            "symbol fill_time side last_fill_quantity trade_date",
            ("btch4", at(4, "16:00"), None, 5),
            ("BTCH4", at(4, "16:00:00.000001"), "S", 2),
            ("FLAT", at(4, "09:00"), "B", 1),
            ("FLAT", at(4, "10:00"), "S", 1, march(5)),
            market="futures",
        ),
        price_ticks=make_records(
            "symbol feed tick_time price", ("BTCH4", "settlement", at(4, "22:30"), 10)
        ),
    )
    assert_rows_equal(
        result_df.drop("account"),
        [(DAY, "BTCH4", 5, 0, 5, 10.0, 50.0), (march(5), "BTCH4", 5, 2, 3, None, None)],
    )


def test_adhoc_query_counts_only_derivatives_and_uses_first_closing_price(report):
    result_df = report(
        "adhoc_sql_query",
        instruments=listings(
            "id symbol instrument_type", (1, "X"), (2, "S"), (3, "S", "SPOT")
        ),
        fills=fills("symbol last_fill_quantity", ("X", 2 * N), ("X", None), ("S", N)),
        trading_eod=entries(
            "amount trade_date", (1,), (0,), (1, march(5)), (1, date(2019, 12, 31))
        ),
        daily_marks=closes("mark_id price", (2, 99), (1, 10)),
        eod_balances=make_records(
            "account", ("V-1",), ("V-2",), ("W-1",), date_utc=DAY
        ),
    )
    assert_rows_equal(
        result_df, [(DAY, "V", 2, 20.0, 1, 2), (march(5), "V", 0, 0.0, 1, 0)]
    )
