"""Declare, discover and audit primary keys, the default keys for inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    count_if,
    lit,
    size,
    struct,
)

from closebook.functions import row_hash
from closebook.functions.amounts import total
from closebook.operators import keyed
from closebook.operators.inclusions import ValueIndex
from closebook.operators.reshape import union_by_name
from closebook.operators.unique_keys import describe_keys, find_keys
from closebook.session import materialise
from closebook.sources.books import Books, read_tables_with_inferred_schema
from closebook.sources.schemas import PRIMARY_KEYS


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame and its primary key, which is the default for each method's ``keys``."""

    rows: DataFrame
    primary_key: tuple[str, ...]

    def insert_missing(
        self, batch_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table plus the rows of ``batch_df`` whose key is not already present."""
        return union_by_name(
            self.rows, keyed.missing_rows(self.rows, batch_df, keys or self.primary_key)
        )

    def update(
        self, changes_df: DataFrame, order: Sequence[str] = (), keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the table with shared non-key columns updated from each key's latest change.

        If ``order`` is omitted, the change with the greatest values is treated as the latest.
        """
        keys = keys or self.primary_key
        value_columns = [
            c for c in self.rows.columns if c in changes_df.columns and c not in keys
        ]
        return keyed.update_by_key(
            self.rows, changes_df, keys, value_columns, order or value_columns
        )

    def delete(self, deletes_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the table without the rows whose key appears in ``deletes_df``."""
        return keyed.delete_by_key(self.rows, deletes_df, keys or self.primary_key)

    def count(self, changes_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Count the changes and the matching table rows for each key in ``changes_df``."""
        return keyed.count_by_key(self.rows, changes_df, keys or self.primary_key)

    def audit(self) -> DataFrame:
        """Return a one-row summary of primary key violations, treating nulls as equal.

        Rows with the same key conflict if they differ in any other column. Only the key and two
        row hashes are shuffled.
        """
        content_hash = row_hash(self.rows.columns)
        key_stats_df = self.rows.groupBy(struct(*self.primary_key).alias("key")).agg(
            F.count("*").alias("rows"),
            (F.min(content_hash) != F.max(content_hash)).alias("conflicts"),
        )
        has_null = array_max(
            array(*(col("key")[name].isNull() for name in self.primary_key))
        )
        return key_stats_df.agg(
            lit(list(self.primary_key)).alias("key_columns"),
            total("rows").alias("row_count"),
            total("rows", has_null).alias("null_key_rows"),
            F.count("*").alias("key_count"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if("conflicts").alias("conflicting_keys"),
        )


class TableRegistry(dict[str, KeyedTable]):
    """Registry of keyed tables by name. Looking up an unregistered table raises ``KeyError``."""

    @classmethod
    def of(
        cls, books: Books, keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS
    ) -> TableRegistry:
        """Build a registry of the tables in ``books`` that have a declared primary key."""
        registry = cls()
        for name, key in keys.items():
            registry.register(name, getattr(books, name), key)
        return registry

    def __missing__(self, name: str) -> KeyedTable:
        raise KeyError(f"no table {name!r} is registered")

    def register(self, name: str, df: DataFrame, primary_key: Sequence[str]) -> None:
        """Register a table with its primary key, replacing any existing entry."""
        if not primary_key or not set(primary_key) <= set(df.columns):
            raise ValueError(
                f"the key of {name} must be some of its columns, not {primary_key}"
            )
        self[name] = KeyedTable(df, tuple(primary_key))

    def discover(
        self, name: str, df: DataFrame, avoid: Sequence[str] = ()
    ) -> tuple[str, ...]:
        """Infer the best candidate key from the data, register it and return it.

        Keyed writes cannot match a row with a null in its key, so prefer the fewest such rows,
        then the fewest and earliest columns. Use ``avoid`` to exclude mutable columns.
        """
        search_result = find_keys(df)
        keys = [key for key in search_result.keys if set(key).isdisjoint(avoid)]
        if not keys:
            raise ValueError(
                f"the rows of {name} have no key without {', '.join(avoid)}"
            )
        key_stats_df = describe_keys(df, keys, search_result.repeated)
        null_key_counts = {tuple(key): count for key, count in key_stats_df.collect()}
        self.register(name, df, min(keys, key=null_key_counts.get))
        return self[name].primary_key

    def audit(self) -> DataFrame:
        """Audit every table, one row per ``table_name``. Key violations do not raise."""
        audits = {name: table.audit() for name, table in self.items()}
        return union_by_name(
            *(
                df.select(lit(name).alias("table_name"), "*")
                for name, df in audits.items()
            )
        )


def find_candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find each table's minimal keys, with the count of distinct rows with a null in each key.

    The search covers all rows and columns. Tables are processed sequentially and each result is
    materialised, so the driver holds the plans and filters of only one search at a time.
    """

    def find_table_keys(name: str, df: DataFrame) -> DataFrame:
        return materialise(describe_keys(df, *find_keys(df))).select(
            lit(name).alias("table_name"),
            array_join("key", ",").alias("key_columns"),
            size("key").alias("column_count"),
            "null_key_rows",
        )

    return union_by_name(*(find_table_keys(name, df) for name, df in tables.items()))


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each table's candidate keys (minimal unique column sets) from its files."""
    return find_candidate_keys(
        read_tables_with_inferred_schema(spark, data_dir, list(PRIMARY_KEYS))
    )


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover join keys between the tables, and the unmatched rows that each join would drop.

    No source enforces foreign keys, so a column qualifies if at least 90% of distinct values match.
    """
    names = [*PRIMARY_KEYS, "account_config", "daily_marks"]
    return ValueIndex.of(
        read_tables_with_inferred_schema(spark, data_dir, names)
    ).links(min_percent=90)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each table with a declared primary key."""
    return TableRegistry.of(Books(spark, data_dir)).audit()
