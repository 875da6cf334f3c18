"""Match offsetting reconciliation breaks.

A balance reported under a different account or type than in the ledger causes two breaks: an
ignored ledger row and a report entry missing from the ledger. Matching the two leaves only the
breaks that need manual investigation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from closebook.functions.amounts import MONEY, add_money, negate_money, total
from closebook.operators.joins import replace_aliases
from closebook.operators.matching import match_within_tolerance
from closebook.plans.valuation.holdings import Holdings
from closebook.plans.valuation.ledger import LEDGER, LOAN
from closebook.plans.valuation.reconciliation import find_one_sided_entries
from closebook.session import materialise
from closebook.sources.books import select_rules

TOLERANCE = Decimal("0.01")
REPORT = "report"

_GROUP_KEY = ("date_utc", "currency")
_DETAIL_COLUMNS = ("account", "balance_type", "balance")


def match_breaks(holdings: Holdings, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Match breaks per day and currency; each row has a ``ledger`` side, ``report`` side or both.

    Maximizes the number of pairs within ``tolerance``, then minimizes their total difference.
    Loans carry raw currency codes, so their aliases are first resolved to the ledger's codes.
    """
    aliases = select_rules(holdings.books.report_rules, "currency_alias", "target")
    entries = find_one_sided_entries(holdings).withColumn("alias", col("currency"))
    currency = when(col("book") == LOAN, col("alias")).otherwise(col("currency"))
    normalized = replace_aliases(entries, "alias", aliases).withColumn(
        "currency", currency
    )
    breaks = materialise(normalized.select(*_GROUP_KEY, *_DETAIL_COLUMNS, "book"))
    in_ledger = col("book") == LEDGER
    sides = breaks.where(in_ledger), breaks.where(~in_ledger)
    return match_within_tolerance(*sides, _GROUP_KEY, "balance", tolerance).toDF(
        *_GROUP_KEY, LEDGER, REPORT
    )


def get_matched_break_details(breaks: DataFrame) -> DataFrame:
    """Return both sides' details and the ``difference`` (ledger minus report) for each pair."""
    details = (
        f"{side}.{name} AS {side}_{name}"
        for side in (LEDGER, REPORT)
        for name in _DETAIL_COLUMNS
    )
    pairs = breaks.where(_is_pair()).withColumn("difference", _balance_difference())
    return pairs.selectExpr(*_GROUP_KEY, *details, f"{REPORT}.book", "difference")


def open_breaks(breaks: DataFrame) -> DataFrame:
    """Return the unmatched breaks, each with its ``side``."""
    side = when(col(LEDGER).isNotNull(), LEDGER).otherwise(REPORT).alias("side")
    details = (
        coalesce(LEDGER, REPORT)[name].alias(name)
        for name in (*_DETAIL_COLUMNS, "book")
    )
    return breaks.where(~_is_pair()).select(*_GROUP_KEY, side, *details)


def summarize_breaks(breaks: DataFrame) -> DataFrame:
    """Count breaks and matched pairs, and sum absolute differences, per day and currency."""
    return breaks.groupBy(*_GROUP_KEY).agg(
        count(LEDGER).alias("ledger_breaks"),
        count(REPORT).alias("report_breaks"),
        count_if(_is_pair()).alias("pair_count"),
        count_if(~_is_pair()).alias("open_breaks"),
        total(F.abs(_balance_difference())).cast(MONEY).alias("total_difference"),
    )


def _is_pair() -> Column:
    return col(LEDGER).isNotNull() & col(REPORT).isNotNull()


def _balance_difference() -> Column:
    return add_money(col(LEDGER)["balance"], negate_money(col(REPORT)["balance"]))
