"""Column expressions composed of Spark built-in functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged.

    ``F.expr`` makes a quarter as many JVM calls as ``F.col``, which adds up in larger plans.
    """
    return expr(quoted(value)) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Prevent downstream filters from re-evaluating a costly expression. Use once per ``select``.

    When Spark pushes a predicate below a projection, it inlines a column's full expression at every
    reference. Pushdown stops at a generator, and this one yields exactly one row per input row.
    """
    return explode(array(value))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return expr(
        f"xxhash64({', '.join(f'{c}, {c} IS NULL' for c in map(quoted, columns))})"
    )
