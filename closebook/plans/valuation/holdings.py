"""Valued holdings shared by the NAV statement, the position file and the controls."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from closebook.operators.days import Calendar
from closebook.period import ALL_DAYS, Period
from closebook.plans.valuation import cash, ledger
from closebook.plans.valuation.marks import mark_table, value_at_marks
from closebook.session import materialise, run_concurrently, stage
from closebook.sources.books import Books


class Holdings:
    """The firm's holdings on a period's report days. Each query plan is built on first access."""

    def __init__(self, books: Books, period: Period = ALL_DAYS):
        self.books = books
        self.period = period

    @cached_property
    def calendar(self) -> Calendar:
        """The calendar of report days."""
        return ledger.get_report_days(self.books, self.period)

    @cached_property
    def marks(self) -> DataFrame:
        """The USD price per currency and day."""
        return mark_table(self.books, self.period)

    @cached_property
    def entries(self) -> DataFrame:
        """Valued asset and loan entries as reported, with custody wallets rolled up."""
        return value_at_marks(
            ledger.roll_up_vault(self._unpriced), self.marks, "date_utc"
        )

    @cached_property
    def entries_to_sum(self) -> DataFrame:
        """Rows with the same totals as :attr:`entries`; skips the roll-up and its second scan."""
        return value_at_marks(self._unpriced, self.marks, "date_utc")

    @cached_property
    def bank_cash(self) -> DataFrame:
        """Cash per report day, bank account and currency."""
        return cash.bank_cash(self.books.bank_balances, self.marks, self.calendar)

    @cached_property
    def broker_cash(self) -> DataFrame:
        """Total equity per report day and broker account."""
        return cash.broker_cash(self.books.inbox_files, self.calendar)

    @cached_property
    def cash_lines(self) -> DataFrame:
        """All cash as ``report_day``, ``section`` (bank, broker, fixed), ``label``, ``value``."""

        def to_lines(
            df: DataFrame, section: str, label_col: str, value_col: str
        ) -> DataFrame:
            selected = df.select("report_day", lit(section), label_col, value_col)
            return selected.toDF("report_day", "section", "label", "value")

        fixed = cash.fixed_cash(self.books.report_rules, self.calendar)
        return (
            to_lines(self.bank_cash, "bank", "bank_account", "notional")
            .union(to_lines(self.broker_cash, "broker", "account", "total_equity"))
            .union(
                to_lines(
                    fixed.withColumn("label", lit("FIXED")), "fixed", "label", "amount"
                )
            )
        )

    def computed(self) -> Holdings:
        """Return a copy with marks, cash and entries materialised for reuse across reports."""
        spark = self.books.spark
        cached = Holdings(self.books, self.period)
        cached.calendar, cached.marks = run_concurrently(
            spark, lambda: self.calendar, lambda: stage(self.marks)
        )
        cached.entries, cached.bank_cash, cached.broker_cash = run_concurrently(
            spark,
            lambda: materialise(cached.entries),
            lambda: materialise(cached.bank_cash),
            lambda: materialise(cached.broker_cash),
        )
        cached.entries_to_sum = cached.entries
        return cached

    @cached_property
    def _unpriced(self) -> DataFrame:
        return ledger.book_entries(self.books, self.period)
