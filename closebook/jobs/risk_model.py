"""Store the coin return covariance matrix and its factors for downstream risk and hedging work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.period import ALL_DAYS, Period
from closebook.plans.market.factors import (
    compute_return_covariances,
    compute_return_factors,
)
from closebook.session import new_run_dir
from closebook.sinks.tables import VersionedTable
from closebook.sources.books import Books

COVARIANCE_SCHEMA = "symbol string, other_symbol string, covariance double"
FACTOR_SCHEMA = """factor int, symbol string, loading double, factor_variance double,
                   explained_share double"""


class RiskModel:
    """The ``covariances`` and ``factors`` tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.covariances = VersionedTable(
            spark, f"{path}/covariances", COVARIANCE_SCHEMA
        )
        self.factors = VersionedTable(spark, f"{path}/factors", FACTOR_SCHEMA)

    def fit(self, books: Books, period: Period = ALL_DAYS) -> DataFrame:
        """Rebuild both tables from ticks over the period's full date range; return the factors."""
        self.covariances.replace(
            compute_return_covariances(books.during(period, "price_ticks"))
        )
        self.factors.replace(compute_return_factors(self.covariances.read()))
        return self.factors.read()


def coin_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the covariance matrix of hourly coin returns, and return their common factors."""
    return RiskModel(spark, new_run_dir(spark, "risk-model")).fit(
        Books(spark, data_dir)
    )
