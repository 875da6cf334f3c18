"""Daily trading position reports: client detail, client summary and product summary."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.days import Calendar
from closebook.operators.reshape import (
    collect_names_per_day,
    union_by_name,
    pivot_arrays,
)
from closebook.period import ALL_DAYS, Period
from closebook.plans.trading.clients import (
    client_summary,
    product_summary,
    reportable_positions,
)
from closebook.plans.trading.eod import to_whole_units
from closebook.session import materialise, new_run_dir, run_concurrently, stage
from closebook.sinks.reports import Report, ReportFolder
from closebook.sources.books import Books

CLIENT_DETAIL = Report("trading_client_detail")
CLIENT_SUMMARY = Report("trading_client_summary")
PRODUCT_SUMMARY = Report("trading_product_summary")


class TradingReports:
    """Writes trading reports for the folder's calendar, reading only the days in ``period``."""

    def __init__(self, books: Books, folder: ReportFolder, period: Period = ALL_DAYS):
        self.folder = folder
        self.positions = reportable_positions(books, period)

    def write_all(self) -> dict[str, DataFrame]:
        """Write all three reports from one source scan, and return the written data by name."""
        positions = materialise(self.positions)
        results = run_concurrently(
            self.folder.spark,
            lambda: self.folder.publish(CLIENT_DETAIL, to_whole_units(positions)),
            lambda: self._write_wide(stage(client_summary(positions), "trade_date")),
            lambda: self.folder.publish(PRODUCT_SUMMARY, product_summary(positions)),
        )
        return dict(
            zip(
                [CLIENT_DETAIL.name, CLIENT_SUMMARY.name, PRODUCT_SUMMARY.name], results
            )
        )

    def write_client_detail(self) -> DataFrame:
        """Write and return all client positions."""
        return self.folder.publish(CLIENT_DETAIL, to_whole_units(self.positions))

    def write_client_summary(self) -> DataFrame:
        """Write client totals pivoted by product, and return them in their pre-pivot array form."""
        summary = stage(client_summary(self.positions), "trade_date")
        self._write_wide(summary)
        return summary

    def write_product_summary(self) -> DataFrame:
        """Write and return product totals aggregated across clients."""
        return self.folder.publish(PRODUCT_SUMMARY, product_summary(self.positions))

    def _write_wide(self, summary: DataFrame) -> DataFrame:
        """Write each day pivoted on its own products, so its schema is independent of other days.

        Days with the same products are batched into one write that reads only their partitions of
        the staged summary. Returns the written rows with the columns common to all days.
        """
        products_by_day = collect_names_per_day(summary, "trade_date", "products")
        days_by_products = defaultdict(list)
        for day in self.folder.calendar.days:
            days_by_products[products_by_day.get(day, ())].append(day)

        def write_batch(products: tuple[str, ...], days: list[date]) -> DataFrame:
            batch_df = summary.where(Period.of(days).includes("trade_date"))
            wide_df = pivot_arrays(
                batch_df,
                "products",
                "positions",
                products,
                [CLIENT_SUMMARY.folder_column],
            )
            folder = replace(self.folder, calendar=Calendar(tuple(days)))
            return folder.publish(CLIENT_SUMMARY, wide_df).select(*common_df.columns)

        common_df = summary.drop("products", "positions")
        writes = [partial(write_batch, *batch) for batch in days_by_products.items()]
        return union_by_name(
            common_df.limit(0), *run_concurrently(self.folder.spark, *writes)
        )


def _build_full_history_reports(spark: SparkSession, data_dir: str) -> TradingReports:
    books = Books(spark, data_dir)
    days = Calendar.of(books.trading_eod, "trade_date")
    return TradingReports(
        books, ReportFolder(spark, new_run_dir(spark, "trading-reports"), days)
    )


def trading_client_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily positions of active trading clients."""
    return _build_full_history_reports(spark, data_dir).write_client_detail()


def trading_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each client's positions by product, per day and symbol."""
    return _build_full_history_reports(spark, data_dir).write_client_summary()


def trading_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily positions per product, symbol and account."""
    return _build_full_history_reports(spark, data_dir).write_product_summary()
