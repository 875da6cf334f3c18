"""Validate incoming records against the target table's rules before writing."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, substring_index, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from closebook.functions import as_column, evaluate_once
from closebook.functions.text import blank_to_null, plain_decimal


@dataclass(frozen=True)
class ColumnRule:
    """The data type and constraints of a target column.

    ``field`` names the source field if it differs from ``name``, and ``convert`` transforms its
    text before validation. ``default`` applies only when the field is missing from a record; an
    empty field becomes null. Numbers that are not plain decimals are treated as null. Integer
    columns truncate the fractional part.
    """

    name: str
    dtype: DataType = StringType()
    required: bool = False
    max_length: int | None = None
    bounds: tuple[float, float] | None = None
    choices: tuple[str, ...] | None = None
    default: str | None = None
    field: str | None = None
    convert: Callable[[Column], Column] | None = None

    @property
    def source_field(self) -> str:
        """The source field name, lowercased for case-insensitive matching."""
        return (self.field or self.name).lower()

    def text(self, raw: Column) -> Column:
        """Normalise a raw field for validation. ``raw`` is null when the field is missing."""
        text = coalesce(raw, lit(self.default))
        if self.convert:
            text = self.convert(text).cast("string")
        if isinstance(self.dtype, IntegralType):
            return substring_index(plain_decimal(text), ".", 1)
        if isinstance(self.dtype, NumericType):
            return plain_decimal(text)
        return blank_to_null(text)

    def fails(self, text: Column) -> Column:
        """Return whether the output of :meth:`text` is invalid, or null in a required column."""
        value = text.try_cast(self.dtype)
        is_valid = value.isNotNull()
        if self.max_length is not None:
            is_valid &= length(text) <= self.max_length
        if self.bounds:
            is_valid &= value.between(*self.bounds)
        if self.choices:
            is_valid &= value.isin(*self.choices)
        return when(text.isNull(), self.required).otherwise(~is_valid)


@dataclass(frozen=True)
class TableRules:
    """The column rules of a target table, in validation order."""

    columns: tuple[ColumnRule, ...]

    @classmethod
    def from_schema(cls, schema: StructType) -> TableRules:
        """Infer rules from a schema's types, ``VARCHAR`` lengths and ``NOT NULL`` constraints."""
        return cls(tuple(_infer_column_rule(column) for column in schema))

    def change(self, name: str, /, **settings: object) -> TableRules:
        """Return a copy of the rules with the given settings replaced for one column."""
        self._require(name)
        return TableRules(
            tuple(
                replace(rule, **settings) if rule.name == name else rule
                for rule in self.columns
            )
        )

    def read_from(self, name: str, field: str) -> TableRules:
        """Populate a column from a source field with a different name."""
        return self.change(name, field=field)

    def rename(self, name: str, new_name: str) -> TableRules:
        """Rename an output column without changing its source field."""
        return self.change(name, name=new_name, field=self._require(name).source_field)

    def override(self, name: str, value: object) -> TableRules:
        """Set a column to a constant, ignoring the source value."""
        return self.change(name, convert=lambda _: lit(value))

    def drop(self, name: str) -> TableRules:
        """Exclude a column from both validation and output."""
        self._require(name)
        return TableRules(tuple(rule for rule in self.columns if rule.name != name))

    def _require(self, name: str) -> ColumnRule:
        for rule in self.columns:
            if rule.name == name:
                return rule
        raise KeyError(f"no column {name!r} in the table description")


def conform(
    records: DataFrame,
    rules: TableRules,
    keep: Sequence[str] = (),
    earlier_error: str | None = None,
) -> DataFrame:
    """Cast and validate records, flagging invalid ones instead of failing the job.

    The result has the ``keep`` columns, then ``error`` with the name of the first invalid column,
    then the target columns, which are null for invalid records. ``earlier_error`` names a column
    of upstream errors, which take precedence.
    """
    source_fields = {
        name.lower(): as_column(name).cast("string") for name in records.columns
    }
    null_string = lit(None).cast("string")
    normalised_df = records.select(
        *keep,
        (col(earlier_error) if earlier_error else null_string).alias("error"),
        *(
            r.text(source_fields.get(r.source_field, null_string)).alias(r.name)
            for r in rules.columns
        ),
    )
    failures = [
        when(rule.fails(as_column(rule.name)), rule.name) for rule in rules.columns
    ]
    is_valid = col("error").isNull()
    return normalised_df.withColumn(
        "error", evaluate_once(coalesce("error", *failures))
    ).select(
        *keep,
        "error",
        *(
            when(is_valid, as_column(r.name).try_cast(r.dtype)).alias(r.name)
            for r in rules.columns
        ),
    )


def _infer_column_rule(column: StructField) -> ColumnRule:
    """Infer a column rule from a schema field.

    Spark reads a stored ``VARCHAR`` as a string and records its length in the field's metadata.
    """
    rule = ColumnRule(column.name, column.dataType, required=not column.nullable)
    declared_type = column.metadata.get(
        "__CHAR_VARCHAR_TYPE_STRING", column.dataType.simpleString()
    )
    if length_match := re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type):
        return replace(rule, dtype=StringType(), max_length=int(length_match[1]))
    return rule
