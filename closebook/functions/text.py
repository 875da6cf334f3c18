"""Column expressions for parsing numbers, CSV lines and symbol maps from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
)

from closebook.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"

# Captures the key and number of a valid entry in a symbol map such as `"SYM"=>"1.5", "SYM2"=>"2"`.
_MAP_ENTRY_PATTERN = (
    r'(?:\A|,)\s*+"([^",]*+)"\s*+=>\s*+'
    r'"?\s*+([-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?)\s*+"?\s*+(?=,|\z)'
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def equals_ignore_case(text: ColumnOrName, *values: str) -> Column:
    """Return whether the text equals any of ``values``, ignoring case, or null for null input."""
    return lower(text).isin([value.lower() for value in values])


def plain_decimal(text: ColumnOrName) -> Column:
    """Return the text if it is digits with an optional minus sign and fraction, otherwise null.

    A cast alone would also accept whitespace padding, exponents, ``NaN`` and ``Infinity``.
    """
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text)


def split_lines(content: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(as_column(content), lit("\r\n"), lit("\n")), "\n")


def split_fields(line: ColumnOrName) -> Column:
    """Split a comma-separated line into fields. Quoting is not supported."""
    return split(line, ",")


def get_value_by_name(
    names: ColumnOrName, values: ColumnOrName, name: str | Column
) -> Column:
    """Return the value at the first index of ``name`` in ``names``; null if either is missing."""
    return get(values, array_position(names, name).cast("int") - 1)


def parse_symbol_map(text: ColumnOrName) -> Column:
    """Parse a symbol map into ``struct(symbols, numbers)``, a pair of parallel arrays.

    Malformed entries and ``NULL`` values are dropped. Arrays are used because Spark's map type
    would fail the job on a duplicate key and its lookups are no faster.
    """
    text = null_to_empty(text)
    pattern = lit(_MAP_ENTRY_PATTERN)
    return struct(
        regexp_extract_all(text, pattern, 1).alias("symbols"),
        regexp_extract_all(text, pattern, 2).cast("array<double>").alias("numbers"),
    )


def symbol_value(symbol_map: ColumnOrName, symbol: ColumnOrName) -> Column:
    """Look up a symbol's value in a parsed symbol map. Return null if missing or not finite."""
    symbol_map = as_column(symbol_map)
    return finite_or_null(
        get_value_by_name(
            symbol_map["symbols"], symbol_map["numbers"], as_column(symbol)
        )
    )


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace infinite and NaN doubles with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)
