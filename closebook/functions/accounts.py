"""Column expressions for parsing account names and classifying balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when

from closebook.functions import ColumnOrName, as_column
from closebook.functions.text import equals_ignore_case, null_to_empty

UNREALIZED = "Unrealized"
MARGIN_LOAN = "Margin Loan"
LENDER_PREFIX = "LEND"


def is_unrealized(balance_type: ColumnOrName = "balance_type") -> Column:
    """Return whether a balance is unrealized P&L. Ignores case, which varies by venue."""
    return equals_ignore_case(null_to_empty(balance_type), UNREALIZED)


def account_prefix(account: ColumnOrName) -> Column:
    """Return the account name up to the first ``-``, or the full name if there is none."""
    return substring_index(account, "-", 1)


def endpoint_of(account: ColumnOrName) -> Column:
    """Extract the venue code: the account name's first segment after any ``LEND-`` prefix."""
    return account_prefix(regexp_replace(account, rf"\A{LENDER_PREFIX}-", ""))


def holding_account(account: ColumnOrName) -> Column:
    """Strip the margin loan suffix to get the account that the loan is netted against."""
    return regexp_replace(account, rf" {MARGIN_LOAN}\z", "")


def balance_class(
    account: ColumnOrName,
    account_type: ColumnOrName,
    balance_type: ColumnOrName,
    balance: ColumnOrName,
) -> Column:
    """Map a balance to an instrument type, to list it with derivatives in the position file."""
    account_type = as_column(account_type)
    is_lender_account = as_column(account).startswith(LENDER_PREFIX)
    return (
        when(is_unrealized(balance_type), "UNREALIZED")
        .when((account_type == "EXCHLOAN") & ~is_lender_account, "MARGINLOAN")
        .when((account_type == "FUND") & (as_column(balance) > 0), "ASSET")
        .otherwise(account_type)
    )
