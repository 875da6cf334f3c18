"""Discover inclusion dependencies (foreign key candidates) between tables, and orphan values.

Joining every pair of columns would scan each table many times. Instead, each table is scanned once
to build an inverted index from values to columns (Kruse, Papenbrock and Naumann, 2015). Values that
occur in the same set of columns are then counted together, so columns are paired only in that
summary. Partial aggregation reduces a skewed value to one count per task, and no group is larger
than the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from closebook.functions import quoted
from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name
from closebook.session import stage


@dataclass(frozen=True)
class ValueIndex:
    """An inverted index of the string and integer values in a set of tables.

    For each value, ``holders`` lists the columns containing it and ``rows`` its row count in each.
    Entries in ``holders`` are indices into ``columns``, a list of (table name, column name) pairs.
    """

    columns: list[tuple[str, str]]
    values: DataFrame

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> ValueIndex:
        """Build the index with one full scan of each table and stage it in the shared directory.

        Strings compare exactly, integers of any width compare by value, and a string never equals
        an integer. Nulls reference nothing and are skipped, as are columns of other types.
        Duplicate rows are included in the counts.
        """
        columns, unpivoted_dfs = [], []
        for table, df in tables.items():
            fields = [
                f
                for f in df.schema
                if isinstance(f.dataType, StringType | IntegralType)
            ]
            value_structs = [
                struct(
                    lit(column_id).alias("holder"),
                    lit(isinstance(field.dataType, StringType)).alias("is_text"),
                    col(quoted(field.name)).cast("string").alias("value"),
                )
                for column_id, field in enumerate(fields, len(columns))
            ]
            if fields:
                columns += [(table, field.name) for field in fields]
                unpivoted_dfs.append(df.select(inline(array(*value_structs))))
        if not columns:
            raise ValueError("the tables have no text or integer column")
        occurrences = sort_array(collect_list(struct("holder", "count"))).alias("held")
        counts = (
            union_by_name(*unpivoted_dfs)
            .dropna()
            .groupBy("is_text", "value", "holder")
            .count()
        )
        values = counts.groupBy("is_text", "value").agg(occurrences)
        values = values.selectExpr(
            "value", "held.holder AS holders", "held.count AS rows"
        )
        return cls(columns, stage(values))

    def links(self, min_percent: int = 90) -> DataFrame:
        """Find inclusion dependencies between columns of different tables.

        A source column links to a target that contains at least ``min_percent`` of its
        ``value_count`` distinct values. ``orphan_values`` counts those missing from the target, and
        ``orphan_rows`` the rows containing them. ``target_coverage`` is the fraction of target
        values referenced; low coverage indicates a false positive, such as a flag that falls within
        a range of ids. Joining on the link causes no fan-out if ``target_is_unique``. A column
        without values has no links.
        """
        return self._links(min_percent).select(
            *self._names(),
            "value_count",
            (col("value_count") - col("shared_values")).alias("orphan_values"),
            (col("row_count") - col("shared_rows")).alias("orphan_rows"),
            (col("shared_values") / col("target_values")).alias("target_coverage"),
            (col("target_values") == col("target_rows")).alias("target_is_unique"),
        )

    def orphans(self, min_percent: int = 90) -> DataFrame:
        """Return each ``value`` missing from a :meth:`links` target, with its row count."""
        partial_links = self._links(min_percent).where("shared_values < value_count")
        partial_links = stage(partial_links.select("holder", "target"))
        is_orphan = ~array_contains("holders", col("target"))
        orphans_df = lookup(
            self._per_holder(), partial_links, ["holder"], "inner", is_orphan
        )
        return orphans_df.select(*self._names(), "value", "row_count")

    def _per_holder(self) -> DataFrame:
        occurrences = inline(arrays_zip("holders", "rows")).alias("holder", "row_count")
        return self.values.select("value", "holders", occurrences)

    def _links(self, min_percent: int) -> DataFrame:
        if not 0 < min_percent <= 100:
            raise ValueError(
                "a link holds for more than 0 and at most 100 percent of the values"
            )
        source, target = col("holder"), col("target")

        def get_column_total(count_col: str, column_id: Column) -> Column:
            """Return a column's total count, which equals its overlap with itself."""
            return F.max(when(source == target, col(count_col))).over(
                Window.partitionBy(column_id)
            )

        tables = lit([table for table, _ in self.columns])
        return (
            self._per_holder()
            .groupBy("holder", "holders")
            .agg(count("*").alias("values"), F.sum("row_count").alias("rows"))
            .withColumn("target", explode("holders"))
            .groupBy("holder", "target")
            .agg(
                F.sum("values").alias("shared_values"),
                F.sum("rows").alias("shared_rows"),
            )
            .withColumns(
                {
                    "value_count": get_column_total("shared_values", source),
                    "row_count": get_column_total("shared_rows", source),
                    "target_values": get_column_total("shared_values", target),
                    "target_rows": get_column_total("shared_rows", target),
                }
            )
            .where(tables[source] != tables[target])
            .where(col("shared_values") * 100 >= col("value_count") * min_percent)
        )

    def _names(self) -> list[Column]:
        tables, columns = (lit(list(names)) for names in zip(*self.columns))
        return [
            get(tables, "holder").alias("table_name"),
            get(columns, "holder").alias("column_name"),
            get(tables, "target").alias("target_table"),
            get(columns, "target").alias("target_column"),
        ]
