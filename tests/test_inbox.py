"""Tests for inbox CSV ingestion. All file contents, valid and malformed, are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from closebook.plans.inbox.bank_changes import (
    CHANGE_RULES,
    filter_valid_changes,
    validate_changes,
    rejected,
)
from closebook.plans.inbox.curve_points import parse_curve_points
from closebook.plans.inbox.statements import broker_statements
from closebook.sources.inbox import read_inbox
from tests.compare import assert_rows_equal
from tests.made_up import inbox, march

STATEMENT = "RECORD,TOTAL EQUITY\nD,1\nM,2.5\n"


def test_each_statement_has_total_equity_or_error_status(spark):
    files = {
        "broker/A_B_20240301.CSV": STATEMENT,
        "broker/crlf_20240301.CSV": "R,X,TOTAL EQUITY\r\n\r\nMM,0,0\r\nM,9, -3 \r\nM,9,4\r\n",
        "broker/twice_20240301.CSV": "R,TOTAL EQUITY,TOTAL EQUITY\nM,5,6",
        "broker/empty_20240301.CSV": "",
        "broker/headless_20240301.CSV": "M,TOTAL EQUITY",
        "broker/short_20240301.CSV": "R,TOTAL EQUITY\nM\nM,1",
        "broker/word_20240301.CSV": "R,TOTAL EQUITY\nM,1e3",
        "broker/column_20240301.CSV": "R,Total Equity\nM,1",
        "broker/A_20240230.CSV": STATEMENT,
        "broker/A_20240301.csv": STATEMENT,
        "broker/_20240301.CSV": STATEMENT,
        "curves/A_20240301.CSV": STATEMENT,
    }
    assert_rows_equal(
        broker_statements(inbox(spark, files)).select(
            "account", "status", "total_equity"
        ),
        [
            ("A_B", "ok", 2.5),
            ("crlf", "ok", -3.0),
            ("twice", "ok", 5.0),
            *((account, "no_total", None) for account in ("empty", "headless")),
            *((account, "bad_value", None) for account in ("short", "word", "column")),
            *[(None, "bad_name", None)] * 3,
        ],
    )


def test_reads_statements_from_directory(spark, tmp_path):
    inbox_dir = tmp_path / "drop box"
    inbox_dir.mkdir()
    (inbox_dir / "A 1%_20240301.CSV").write_text(STATEMENT)
    (inbox_dir / "marked_20240301.CSV").write_text(
        "TOTAL EQUITY\nM", encoding="utf-8-sig"
    )
    (inbox_dir / "empty_20240301.CSV").write_text("")
    (inbox_dir / "binary_20240301.CSV").write_bytes(bytes(range(128, 256)))
    files_df = read_inbox(spark, inbox_dir, prefix="broker/")
    assert files_df.where("content = 'TOTAL EQUITY\nM'").count() == 1
    assert_rows_equal(
        broker_statements(files_df).select("account", "status"),
        [
            ("A 1%", "ok"),
            ("marked", "bad_value"),
            ("empty", "no_total"),
            ("binary", "no_total"),
        ],
    )


def test_curve_points_keep_first_valid_row_per_maturity(spark, tmp_path):
    lines = [
        "Adjusted YTM,Note,Maturity Date,Type",
        "n/a,,2025-01-01,Bond",
        "0.02,,2025-01-01,Deposit",
        "0.03,,2025-01-01,Bond",
        "0.04,,2024-03-01,Bond",
        "0.05,,2026-02-30,Bond",
        "0.06,,2027-01-01,Swap",
        "0.07,,2028-01-01",
    ]
    (tmp_path / "curves").mkdir()
    for name in ("US_T_2024-03-01.csv", "US_2024-13-01.csv", "US_2024-03-01.csv.tmp"):
        (tmp_path / "curves" / name).write_bytes("\r\n".join(lines).encode())
    expected = [("US_T", march(1), date(2025, 1, 1), "Deposit", 0.02)]
    assert_rows_equal(parse_curve_points(read_inbox(spark, tmp_path)), expected)


def test_change_validation_reports_first_invalid_field(spark):
    errors_by_line = {
        f"U,9223372036854775807.9,{'é' * 24},USD,20240301,0.0000000005,255.9,": None,
        "I,-1,A,USD,20240301,1e3,x,desk,surplus": None,
        "u,x,,,": "op",
        "U,9223372036854775808,A,USD,20240301": "id",
        f"U,1,{'A' * 25},USD,20240301": "bank_account",
        "U,1,A": "currency",
        "U,1,A,USD,2024-03-01": "trade_date",
        f"U,1,A,USD,20240301,{'9' * 29}.9999999995": "balance",
        "U,1,A,USD,20240301,1,256": "revision",
        f"U,1,A,USD,20240301,1,-0.5,{'s' * 17}": "source",
    }
    header = "OP,Id,bank_account,currency,trade_date,balance,revision,source"
    validated_df = validate_changes(
        inbox(spark, {"changes/a.csv": "\n".join([header, "", *errors_by_line])})
    )
    assert_rows_equal(
        rejected(validated_df).drop("file_name"),
        [
            (n, error, line)
            for n, (line, error) in enumerate(errors_by_line.items(), start=3)
            if error
        ],
    )
    assert_rows_equal(
        filter_valid_changes(validated_df).select(
            "id", "balance", "revision", "source"
        ),
        [(2**63 - 1, Decimal("0.000000001"), 255, None), (-1, None, None, "desk")],
    )


def test_missing_columns_use_defaults_and_duplicate_headers_reject_file(spark):
    header = "op,id,bank_account,currency,trade_date"
    line = "\nD,1,A,USD,20240301,7"
    files_df = inbox(
        spark,
        {
            "changes/a.csv": f"{header},amt{line}",
            "changes/b.csv": f"{header},x,X{line}",
        },
    )
    validated_df = validate_changes(files_df, CHANGE_RULES.read_from("balance", "AMT"))
    expected = [(None, 7, "manual"), ("header", None, None)]
    assert_rows_equal(validated_df.select("error", "balance", "source"), expected)
