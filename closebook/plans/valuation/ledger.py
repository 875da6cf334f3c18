"""The operations ledger, and the asset and loan books derived from it by the account rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, upper

from closebook.functions.accounts import LENDER_PREFIX, MARGIN_LOAN, endpoint_of
from closebook.functions.text import null_to_empty
from closebook.functions.times import midnight
from closebook.operators.days import Calendar, carry_forward
from closebook.operators.joins import broadcast_lookup, replace_aliases
from closebook.operators.reshape import roll_up
from closebook.period import ALL_DAYS, Period
from closebook.plans.valuation.marks import mark_table, value_at_marks
from closebook.sources.books import Books, select_rules

# Values of the book column. LEDGER includes every row, regardless of the account rules.
ASSET, LOAN, LEDGER = "asset", "loan", "ledger"

# The label that all custody wallets are reported under.
VAULT = "VAULT"

# Asset balances older than this at midnight come from a stale feed and are excluded.
MAX_ASSET_AGE_SECONDS = 79259

ENTRY_KEY = ("date_utc", "account", "currency", "balance_type", "source", "as_of_utc")
ENTRY_COLUMNS = (*ENTRY_KEY, "balance", "notional")

# Filter predicates for each book. Balance type casing varies by venue.
_IS_ASSET = f"""
    asset_label IS NOT NULL AND seconds_from_00utc <= {MAX_ASSET_AGE_SECONDS} AND CASE split_rule
        WHEN 'by_type' THEN lower(coalesce(balance_type, '')) NOT IN ('margin loan', 'unrealized')
        WHEN 'no_wallet' THEN lower(coalesce(balance_type, '')) NOT IN ('wallet', 'borrow_token')
        WHEN 'by_sign' THEN balance > 0 OR lower(balance_type) = 'unrealized'
        ELSE true
    END"""
_IS_LOAN = """
    loan_label IS NOT NULL AND lower(balance_type) <> 'unrealized' AND CASE split_rule
        WHEN 'by_type' THEN lower(balance_type) = 'margin loan'
        WHEN 'by_sign' THEN balance < 0
        ELSE true
    END"""


def get_report_days(books: Books, period: Period = ALL_DAYS) -> Calendar:
    """Return the days in the period that have end-of-day ledger balances."""
    return Calendar.of(
        books.eod_balances.where(period.includes("date_utc")), "date_utc"
    )


def get_nonzero_balances(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return the ledger rows with a nonzero balance.

    ``currency`` is upper-cased. ``common_currency`` resolves aliases, such as staked or bridged
    tokens, to their canonical coin and defaults to the currency itself.
    """
    nonzero_df = books.eod_balances.where(
        period.includes("date_utc") & (col("balance") != 0)
    )
    currency = upper("currency")
    aliases_df = select_rules(books.report_rules, "currency_alias", "target")
    normalized_df = nonzero_df.withColumns(
        {"currency": currency, "common_currency": currency}
    )
    return replace_aliases(normalized_df, "common_currency", aliases_df)


def book_entries(
    books: Books,
    period: Period = ALL_DAYS,
    of: Sequence[str] = (ASSET, LOAN),
    label_ledger: bool = False,
) -> DataFrame:
    """Assign ledger rows to each requested ``book`` and apply reporting labels, in a single scan.

    A margin account holds both assets and liabilities, so its ``split_rule`` determines each row's
    book. Currency aliases don't apply to loans. Ledger entries keep their raw account names unless
    ``label_ledger`` is set, which picks the asset or loan label based on the balance's sign.
    """
    book = lit(of[0]) if len(of) == 1 else explode(lit(list(of)))
    book_filter = (
        f"currency NOT LIKE '%SWAP%' AND if(book = '{ASSET}', {_IS_ASSET}, {_IS_LOAN})"
    )
    label_by_sign = (
        "if(balance > 0 OR lower(balance_type) = 'unrealized', asset_label, loan_label)"
    )
    ledger_label = f"coalesce({label_by_sign}, account)" if label_ledger else "account"
    labels = f"WHEN '{ASSET}' THEN asset_label WHEN '{LOAN}' THEN loan_label ELSE {ledger_label}"
    return (
        _join_account_config(books, period)
        .withColumn("book", book)
        .where(f"book = '{LEDGER}' OR {book_filter}")
        .selectExpr(
            "date_utc",
            f"CASE book {labels} END AS account",
            f"if(book = '{LOAN}', currency, common_currency) AS currency",
            "coalesce(balance_type, '') AS balance_type",
            "source",
            "as_of_utc",
            "balance",
            "book",
        )
    )


def roll_up_vault(entries_df: DataFrame) -> DataFrame:
    """Aggregate the custody wallets' asset entries, which are too numerous to list individually."""
    is_vault_asset = (col("book") == ASSET) & (col("account") == VAULT)
    return roll_up(entries_df, is_vault_asset, ["balance"])


def asset_book(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return the period's asset entries with ``notional``, aggregating the custody wallets."""
    return _value_entries(
        roll_up_vault(book_entries(books, period, [ASSET])), books, period
    )


def loan_book(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return the period's loan entries with ``notional``."""
    return _value_entries(book_entries(books, period, [LOAN]), books, period)


def whole_ledger(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return all nonzero ledger rows in the period with ``notional`` and ``endpoint``."""
    valued_df = _value_entries(book_entries(books, period, [LEDGER]), books, period)
    return valued_df.withColumn("endpoint", endpoint_of("account"))


def loans_outstanding(books: Books, period: Period = ALL_DAYS) -> DataFrame:
    """Return the balances owed to each lender at the start of each report day.

    Each loan's latest balance is forward-filled with no age limit. Zero balances are filtered out
    only after the fill, so that repaid loans drop out. Venue margin loans are excluded.
    """
    account = col("account")
    denylist_df = select_rules(books.report_rules, "denied_lender").toDF("lender_code")
    lenders_df = books.account_config.select("account", "lender_code").dropna()
    lenders_df = broadcast_lookup(lenders_df, denylist_df, ["lender_code"], "left_anti")

    key = ["account", "currency", "balance_type"]
    daily_balances_df = (
        books.eod_balances.where(
            period.reaches("date_utc")
            & (col("balance_type") != MARGIN_LOAN)
            & (account.startswith(f"{LENDER_PREFIX}-") | account.contains("Loan"))
        )
        .withColumns(
            {"currency": upper("currency"), "known_from": date_add("date_utc", 1)}
        )
        .groupBy(*key, "known_from")
        .agg(F.max("balance").alias("balance"))
        .transform(broadcast_lookup, lenders_df, ["account"], "inner")
    )
    return (
        carry_forward(
            daily_balances_df, key, "known_from", get_report_days(books, period)
        )
        .where(col("balance") != 0)
        .select(
            "report_day",
            *key,
            "lender_code",
            "balance",
            midnight("known_from").alias("as_of"),
        )
    )


def _value_entries(entries_df: DataFrame, books: Books, period: Period) -> DataFrame:
    return value_at_marks(entries_df, mark_table(books, period), "date_utc").select(
        *ENTRY_COLUMNS
    )


def _join_account_config(books: Books, period: Period) -> DataFrame:
    config_df = books.account_config.select(
        "account", "source_table", "asset_label", "loan_label", "split_rule"
    )
    joined_df = broadcast_lookup(
        get_nonzero_balances(books, period), config_df, ["account"]
    )
    return joined_df.withColumn("source", null_to_empty("source_table"))


def nav_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily asset book in USD, with the custody wallets aggregated."""
    return asset_book(Books(spark, data_dir))


def nav_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily loan book in USD."""
    return loan_book(Books(spark, data_dir))


def ops_eod_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ledger in USD with each row's endpoint, without applying the book filters."""
    return whole_ledger(Books(spark, data_dir))


def outstanding_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances owed to each lender at the start of every report day."""
    return loans_outstanding(Books(spark, data_dir))
