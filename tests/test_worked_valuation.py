"""Test the valuation and position reports on synthetic firm data against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import assert_rows_equal
from tests.made_up import at, march, make_records

DAY = march(4)

# One margin account, two partially offsetting custody wallets, and an unconfigured account.
FIRM_TABLES = {
    "account_config": make_records(
        "account asset_label loan_label split_rule account_type endpoint",
        ("V-1", "V-1", "V-1 Margin Loan", "by_sign", "ASSET", "MAPPED"),
        ("V-1 Margin Loan", None, None, None, "EXCHLOAN", "MAPPED"),
        ("C-1", "VAULT"),
        ("C-2", "VAULT"),
    ),
    "eod_balances": make_records(
        "account currency balance balance_type",
        ("V-1", "btc", 3),
        ("V-1", "BTC", -1),
        ("V-1", "USDT", -5, "UNREALIZED"),
        ("C-1", "BTC", 5),
        ("C-2", "BTC", -1),
        ("U-1", "BTC", 7),
        ("U-1", "BTC", None),
        date_utc=DAY,
        balance_type="",
        seconds_from_00utc=0,
    ),
    "daily_marks": make_records(
        "mark_id symbol price",
        (1, "BTC", 10),
        (2, "USDT", 1),
        (3, "EUR", 2),
        source="desk",
        mark_date=DAY,
    ),
    "report_rules": make_records(
        "kind name target",
        ("endpoint_exchange", "MAPPED", "VENUE"),
        ("currency_alias", "WBTC", "BTC"),
    ),
    "position_snapshots": [
        {
            "account": "V-2",
            "exchange": "venue",
            "snapshot_time": at(4, "16:00"),
            "short_positions": '"BTC"=>"1", "ODD"=>"1"',
            "short_positions_notional": '"BTC"=>"14", "ODD"=>"2"',
            "short_unrealized_pnls": '"BTC"=>"-3"',
            "mark_prices": '"BTC"=>"14"',
        }
    ],
    "instruments": make_records(
        "id symbol exchange instrument_type is_linear currency_position expiration_time",
        (1, "BTC", "Venue", "SWAP", 1, "BTC", at(30, "00:00")),
    ),
}

BANK_BALANCES = make_records(
    "id api_name currency balance trade_date",
    (1, "api", "eur", 3),
    (2, "api", "EUR", 3),
    (3, None, "USD", 9),
    (4, None, "EUR", None),
    (5, "api", "EUR", 1, "20240230"),
    (6, "api", "EUR", 1, "2024-03-04"),
    bank_account="B",
    trade_date="20240304",
)


def make_balance_feed_records(*rows):
    columns = "account currency amount as_of shape"
    return make_records(
        columns, *rows, endpoint="FEED", shape="margin", as_of=at(4, "18:00")
    )


def test_reconciliation_assigns_rows_to_buckets_in_all_four_views(report):
    feeds = make_balance_feed_records(
        ("V-1", "BTC", 2, at(4, "15:00")),
        ("V-1", "USDT", -4, at(4, "18:05")),
        ("V-1", "USDT", 99, at(4, "18:05:00.000001")),
        ("V-2", "BTC", 99, at(4, "14:59:59")),
    )
    result_df = report(
        "reconciliation_buckets",
        **FIRM_TABLES,
        balance_feeds=feeds,
        bank_balances=BANK_BALANCES[:1],
    )
    assert_rows_equal(
        result_df.where("assets != 0 OR loans != 0").drop("report_day", "is_total"),
        [
            ("report", "MAPPED", 30.0, -10.0, -5.0, 15.0),
            ("report", "VAULT", 40.0, 0.0, 0.0, 40.0),
            ("report", "", 76.0, -10.0, -5.0, 61.0),
            ("recomputed", "V", 30.0, -10.0, -5.0, 15.0),
            ("recomputed", "VAULT", 40.0, 0.0, 0.0, 40.0),
            ("recomputed", "", 76.0, -10.0, -5.0, 61.0),
            ("ledger", "V", 30.0, -10.0, -5.0, 15.0),
            ("ledger", "C", 50.0, -10.0, 0.0, 40.0),
            ("ledger", "U", 70.0, 0.0, 0.0, 70.0),
            ("ledger", "", 156.0, -20.0, -5.0, 131.0),
            ("feeds", "FEED", 20.0, -4.0, 0.0, 16.0),
            ("feeds", "", 26.0, -4.0, 0.0, 22.0),
            *(
                (view, "CASH", 6.0, 0.0, 0.0, 6.0)
                for view in ("report", "recomputed", "ledger", "feeds")
            ),
        ],
    )


def test_break_requires_difference_of_at_least_one_millionth_and_account_with_feed(
    report,
):
    ledger = [
        ("A", "btc", 1),
        ("A", "BTC", 1),
        ("A", "ETH", 1),
        ("A", "SOL", 0),
        ("B", "BTC", 1),
    ]
    result_df = report(
        "feed_vs_ledger_breaks",
        eod_balances=make_records(
            "account currency balance", *ledger, ("C", "BTC", 1), date_utc=DAY
        ),
        balance_feeds=make_balance_feed_records(
            ("A", "BTC", Decimal("2.000000999")),
            ("A", "eth", Decimal("1.000001")),
            ("A", "SOL", 3),
            ("B", "BTC", 1, None),
        ),
    )
    assert_rows_equal(
        result_df.drop("report_day"),
        [
            ("A", "BTC", 2, Decimal("2.000000999"), "match"),
            ("A", "ETH", 1, Decimal("1.000001"), "break"),
            ("A", "SOL", None, 3, "feed_only"),
            ("B", "BTC", 1, None, "ledger_only"),
        ],
    )


def test_report_only_entries_include_aliased_loans_and_netted_wallets(report):
    loan = FIRM_TABLES["eod_balances"][1] | {"currency": "WBTC"}
    ledger = [*FIRM_TABLES["eod_balances"], loan, loan]
    result_df = report("report_only_entries", **FIRM_TABLES | {"eod_balances": ledger})
    expected_loan = (DAY, "V-1 Margin Loan", "WBTC", "", "", None, -1, 0.0, "loan")
    assert_rows_equal(
        result_df,
        [
            expected_loan,
            expected_loan,
            (DAY, "VAULT", "BTC", "", "", None, 4, 40.0, "asset"),
        ],
    )


def test_nav_by_currency_aggregates_at_three_levels(report):
    assert_rows_equal(
        report("nav_by_currency", **FIRM_TABLES)
        .where("currency != 'USD'")
        .drop("date_utc", "source"),
        [
            ("detail", False, "BTC", "MAPPED", "", 3.0, 30.0),
            ("detail", False, "BTC", "MAPPED", "Margin Loan", -1.0, -10.0),
            ("detail", False, "BTC", "VAULT", "", 4.0, 40.0),
            ("detail", True, "USDT", "MAPPED", "UNREALIZED", -5.0, -5.0),
            ("currency", False, "BTC", "", "", 6.0, 60.0),
            ("currency", True, "USDT", "", "", -5.0, -5.0),
            ("split", False, "", "", "", None, 60.0),
            ("split", True, "", "", "", None, -5.0),
        ],
    )


def test_bank_positions_drop_invalid_dates_and_value_unpriced_usd_at_zero(report):
    result_df = report("bank_positions", **FIRM_TABLES, bank_balances=BANK_BALANCES)
    assert_rows_equal(
        result_df.select("id", "currency", "balance", "notional"),
        [
            (1, "EUR", 3, 6.0),
            (2, "EUR", 3, 6.0),
            (3, "USD", 9, 0.0),
            (4, "EUR", 0, 0.0),
        ],
    )


def test_provider_totals_include_duplicate_loads(report):
    result_df = report("bank_provider_totals", bank_balances=BANK_BALANCES)
    assert_rows_equal(
        result_df.selectExpr(
            "balance_date", "provider = 'api'", "currency", "balance", "row_count"
        ),
        [
            (DAY, True, "EUR", 6, 2),
            (DAY, False, "USD", 9, 1),
            (DAY, False, "EUR", 0, 1),
        ],
    )


def test_mark_alias_is_case_insensitive(report):
    rules = make_records("kind name target", ("mark_alias", "xbt", "btc"))
    result_df = report("daily_mark_table", **FIRM_TABLES | {"report_rules": rules})
    assert_rows_equal(result_df.where("currency = 'XBT'"), [(DAY, "XBT", 10.0, "desk")])


def test_nav_by_exchange_sums_balances_loans_and_derivatives(report):
    result_df = report("nav_by_exchange", **FIRM_TABLES).where("notional != 0")
    assert_rows_equal(
        result_df.selectExpr("exchange = 'VENUE'", "notional", "row_count"),
        [(True, -1.0, 5), (False, 40.0, 1)],
    )


def test_exposure_nets_account_with_margin_loan_before_aggregating(report):
    assert_rows_equal(
        report("exposure_by_underlying", **FIRM_TABLES).drop("report_day"),
        [
            ("BTC", 60.0, -14.0, 46.0, -14.0),
            ("USDT", 0.0, -5.0, -5.0, 0.0),
            ("UNKNOWN", 0.0, -2.0, -2.0, 0.0),
            ("USD", 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_position_files_net_margin_loans_into_their_account(report):
    result_df = report("position_file_summary", **FIRM_TABLES).where("account = 'V-1'")
    assert_rows_equal(
        result_df.drop("report_day", "account"),
        [("VENUE", "BTC", 2.0, 20.0, 2), ("VENUE", "USDT", -5.0, -5.0, 1)],
    )


def test_instrument_mark_is_unweighted_mean_across_rows(report):
    result_df = report("position_file_marks", **FIRM_TABLES).where("instrument = 'BTC'")
    assert_rows_equal(result_df, [(DAY, "BTC", 11.0, 10.0, 14.0, -3.0, 4)])


def test_broker_statements_are_due_for_previous_business_day(report):
    files = [
        ("broker/A_20240301.CSV", "R,TOTAL EQUITY\nM,1"),
        ("broker/B_20240301.CSV", ""),
    ]
    result_df = report(
        "overdue_broker_statements",
        eod_balances=make_records("date_utc", (march(1),), (DAY,), (march(5),)),
        inbox_files=make_records("file_name content", *files),
    )
    assert_rows_equal(
        result_df.drop("account"),
        [
            (DAY, march(1), "B_20240301.CSV", "no_total"),
            (march(5), DAY, "A_20240304.CSV", "missing"),
            (march(5), DAY, "B_20240304.CSV", "missing"),
        ],
    )
