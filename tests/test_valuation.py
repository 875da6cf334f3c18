"""Tests for marks, ledgers, cash and the NAV statement, on data small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from closebook.operators.days import Calendar
from closebook.plans.valuation import (
    cash,
    controls,
    ledger,
    reconciliation,
    statement,
    strategies,
)
from closebook.plans.valuation.balances import build_balance_summary, unmapped_accounts
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.marks import mark_table
from closebook.sources.books import Books
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import books, inbox, march, make_records, table


@pytest.fixture(scope="module")
def firm(spark):
    """Build source tables for Friday, Saturday and Monday (no Sunday ledger). BTC rises from 100 to 110."""
    loan_terms = {
        "token": "BTC",
        "principal": 1.0,
        "rate": 0.36,
        "basis": 360,
        "first_day": march(1),
    }
    account_config = make_records(
        "account asset_label loan_label nav_section account_type strategy loan_terms alert_muted",
        ("EX-1", "EX-1", None, "exchange", "ASSET"),
        ("IDLE", "IDLE", None, "other", "ASSET"),
        ("QUIET", "QUIET", None, "other", "ASSET", None, None, True),
        ("LEND-X-1", None, "LEND-X-1", "loan", "LOAN"),
        ("ST-1", "ST-1", None, "strategy", "ASSET", "carry", loan_terms),
        ("LOST-1", "LOST-1"),
    )
    balances = make_records(
        "date_utc account currency balance",
        (march(1), "EX-1", "BTC", 2),
        (march(2), "EX-1", "btc", 3),
        (march(2), "EX-1", "DUST", 5),
        (march(2), "LEND-X-1", "USD", -40),
        (march(2), "ST-1", "USD", "150.5"),
        (march(2), "LOST-1", "USD", 1000),
        (march(2), "NOBODY", "USD", 7),
        (march(4), "EX-1", "USD", 1),
    )
    marks = make_records(
        "mark_id mark_date symbol price",
        (1, march(1), "BTC", 100),
        (2, march(2), "BTC", 110),
        (3, march(2), "USD", 1),
        (4, march(2), "EUR", 2),
    )
    bank_row = {
        "id": 1,
        "bank_account": "B",
        "currency": "eur",
        "balance": 5,
        "trade_date": "20240301",
    }
    fixed_cash_rule = {
        "name": "deposit",
        "amount": 8,
        "start_date": march(2),
        "end_date": march(3),
    }
    return books(
        spark,
        account_config=table(spark, "account_config", *account_config),
        eod_balances=table(
            spark, "eod_balances", *balances, balance_type="", seconds_from_00utc=0
        ),
        daily_marks=table(spark, "daily_marks", *marks, source="desk"),
        bank_balances=table(spark, "bank_balances", bank_row),
        inbox_files=inbox(spark, {"broker/F_20240301.CSV": "R,TOTAL EQUITY\nM,20"}),
        report_rules=table(spark, "report_rules", fixed_cash_rule, kind="fixed_cash"),
    )


def test_nav_statement_computes_lines_and_totals(firm):
    lines_df = statement.build_nav_statement(Holdings(firm)).drop("line_no", "delta")
    lines_by_day = {day: [] for day in (march(1), march(2), march(4))}
    for day, *line in collect_rows(lines_df):
        lines_by_day[day].append(line)
    assert_rows_equal(
        lines_by_day[march(2)],
        [
            ("exchange", "EX-1", 330.0, 200.0),
            ("other", "IDLE", 0.0, 0.0),
            ("other", "QUIET", 0.0, 0.0),
            ("loan", "LEND-X-1", -40.0, 0.0),
            ("bank", "B", 10.0, 0.0),
            ("broker", "F", 20.0, 20.0),
            ("fixed", "FIXED", 8.0, 0.0),
            ("strategy", "carry", 39.78, -100.1),
            ("total", "exchange", 330.0, 200.0),
            ("total", "broker", 20.0, 20.0),
            ("total", "bank", 10.0, 0.0),
            ("total", "assets", 368.0, 220.0),
            ("total", "loan", -40.0, 0.0),
            ("total", "strategy", 39.78, -100.1),
            ("total", "net_assets", 367.78, 119.9),
        ],
    )
    assert {line[-1] for line in lines_by_day[march(1)] + lines_by_day[march(4)]} == {
        None
    }


def test_strategy_accounts_use_half_even_rounding(firm):
    holdings = Holdings(firm)
    lines_df = strategies.compute_strategy_account_changes(holdings)
    result_df = strategies.compute_strategy_changes(lines_df, holdings).where(
        col("report_day") == march(2)
    )
    assert_rows_equal(
        result_df, [(march(2), "carry", 150.0, -110.0, -0.22, 39.78, -100.1, 139.88)]
    )


def test_change_attribution_splits_price_and_quantity_effects(firm):
    attribution_df = statement.compute_change_attribution(Holdings(firm)).where(
        "account = 'EX-1'"
    )
    assert_rows_equal(attribution_df, [(march(2), "EX-1", 200.0, 330.0, 20.0, 110.0)])


def test_controls_flag_unchanged_lines_config_gaps_and_unpriced_holdings(firm):
    holdings = Holdings(firm)
    unchanged_df = controls.find_unchanged_lines(
        statement.build_nav_statement(holdings), firm.account_config
    )
    assert_rows_equal(
        unchanged_df,
        [(march(2), "other", "IDLE", 0.0), (march(2), "broker", "F", 20.0)],
    )
    gaps_df = controls.find_account_config_gaps(firm).select("problem", "account")
    assert_rows_equal(
        gaps_df, [("no_book", "NOBODY"), ("unmapped", "LOST-1"), ("unlisted", "LOST-1")]
    )
    unpriced_df = controls.unpriced_holdings(holdings).where(
        col("date_utc") == march(2)
    )
    assert_rows_equal(unpriced_df, [(march(2), "asset", "DUST", "missing", 1, 5)])
    unmapped_df = unmapped_accounts(build_balance_summary(holdings)).where(
        col("date_utc") == march(2)
    )
    assert {row.account for row in unmapped_df.collect()} == {
        "LOST-1",
        "CASH",
        "BROKER",
        "FIXED",
    }


def test_marks_apply_source_priority_deny_list_and_aliases(spark):
    marks = make_records(
        "mark_id source symbol name price",
        (1, "desk", "BTC", None, 1),
        (2, "aggregator", "btc", "Impostor", 2),
        (3, "aggregator", "btc", None, 3),
        (4, "aggregator", "Btc", "Bitcoin", 4),
        (5, "aggregator", "BTC", "Bitcoin", 5),
        (6, "desk", "WBTC", None, 6),
        (7, "desk", "OWN", "Impostor", None),
    )
    rules = make_records(
        "kind name target",
        ("denied_name", "Impostor"),
        ("mark_alias", "WBTC", "BTC"),
        ("mark_alias", "YWBTC", "WBTC"),
        ("mark_alias", "OWN", "GONE"),
        ("mark_alias", "BTC", None),
    )
    sources = books(
        spark,
        daily_marks=table(spark, "daily_marks", *marks, mark_date=march(1)),
        report_rules=table(spark, "report_rules", *rules),
    )
    assert_rows_equal(
        mark_table(sources).drop("mark_date"),
        [
            ("BTC", 4.0, "aggregator"),
            ("WBTC", 4.0, "aggregator"),
            ("YWBTC", 6.0, "desk"),
            ("OWN", 0.0, "desk"),
        ],
    )


def test_split_rules_assign_balances_to_asset_and_loan_books(spark):
    rules = ["by_type", "by_sign", "no_wallet"]
    account_config = make_records(
        "account split_rule", *zip(rules, rules), ("plain", None)
    )
    balances = make_records(
        "account balance_type balance currency seconds_from_00utc",
        ("by_type", "margin LOAN", -1),
        ("by_type", "Unrealized", 2),
        ("by_type", None, -3),
        ("by_sign", "", -4),
        ("by_sign", "unrealized", -5),
        ("by_sign", None, -6),
        ("no_wallet", "Wallet", 7),
        ("plain", "", 8, "old", 79259),
        ("plain", "", 9, "USD", 79260),
        ("plain", "", 10, "btc-swap"),
        ("plain", "", 0),
    )
    alias_rule = {"kind": "currency_alias", "name": "OLD", "target": "NEW"}
    sources = books(
        spark,
        account_config=table(
            spark, "account_config", *account_config, asset_label="A", loan_label="L"
        ),
        eod_balances=table(
            spark, "eod_balances", *balances, currency="USD", seconds_from_00utc=0
        ),
        report_rules=table(spark, "report_rules", alias_rule),
    )
    assets = [("A", "USD", -3), ("A", "USD", -5), ("A", "NEW", 8)]
    loans = [
        ("L", "USD", -1),
        ("L", "USD", -4),
        ("L", "USD", 7),
        ("L", "OLD", 8),
        ("L", "USD", 9),
    ]
    assert_rows_equal(
        ledger.book_entries(sources).select("account", "currency", "balance"),
        assets + loans,
    )


def test_loans_outstanding_excludes_repaid_loans(spark):
    entries = make_records(
        "date_utc balance account",
        (march(1), -5),
        (march(2), 1, "OTHER"),
        (march(3), 0),
        (march(4), 1, "OTHER"),
    )
    defaults = {"account": "LEND-X", "currency": "usd", "balance_type": ""}
    sources = books(
        spark,
        eod_balances=table(spark, "eod_balances", *entries, **defaults),
        account_config=table(
            spark, "account_config", {"account": "LEND-X", "lender_code": "X"}
        ),
    )
    outstanding_df = ledger.loans_outstanding(sources).select("report_day", "balance")
    assert_rows_equal(outstanding_df, [(march(2), -5), (march(3), -5)])


def test_bank_cash_falls_back_to_all_balances_from_latest_available_date(spark):
    rows = make_records(
        "trade_date currency balance",
        ("20240301", "USD", 1),
        ("20240301", "usd", "0.000000001"),
        ("20240301", "EUR", 5),
        ("20240304", "USD", None),
        ("03/05/24", "USD", 9),
    )
    calendar = Calendar((march(3), march(20)))
    cash_df = cash.bank_cash(
        table(spark, "bank_balances", *rows), mark_table(books(spark)), calendar
    )
    assert_rows_equal(
        cash_df.drop("bank_account"),
        [
            (march(3), "USD", march(1), 2, Decimal("1.000000001"), 1.0),
            (march(3), "EUR", march(1), 2, 5, 0.0),
            (march(20), "USD", march(4), 16, 0, 0.0),
        ],
    )


def test_included_and_ignored_notional_sum_to_ledger_total(spark, small_dir):
    classified_df = reconciliation.classify_ledger(Holdings(Books(spark, small_dir)))
    totals_df = reconciliation.summarize_by_status(classified_df)
    assert_rows_equal(
        totals_df.select(
            "date_utc", col("included_notional") + col("ignored_notional")
        ),
        collect_rows(
            ledger.ops_eod_balances(spark, small_dir)
            .groupBy("date_utc")
            .sum("notional")
        ),
    )
