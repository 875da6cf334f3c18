"""Column expressions for quantities and money: exact sums, fixed-point units and signs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, rint, when

from closebook.functions import ColumnOrName, as_column

NANO_PER_UNIT = 1_000_000_000
MONEY = "decimal(38,9)"

# Fits any 64-bit integer of either sign, and Spark adds ten digits of precision when summing.
_WIDE_INTEGER = "decimal(22,0)"


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(amount, lit(0))


def normalize_negative_zero(amount: Column) -> Column:
    """Convert -0.0 to 0.0, so that an unpriced liability does not print as negative zero."""
    return amount + 0.0


def exact_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum 64-bit integers as a decimal to avoid overflow. Return 0 if there are no values."""
    value = as_column(amount).cast(_WIDE_INTEGER)
    return null_to_zero(F.sum(value if where is None else when(where, value)))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Return 0 if there are no values."""
    return null_to_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def deterministic_sum(amount: ColumnOrName) -> Column:
    """Sum doubles reproducibly, regardless of row order. Return 0 if there are no values.

    Floating-point rounding varies between runs, which would make reruns write different output and
    show spurious changes in account balances. Each amount is therefore split into an integer part
    and two 24-bit slices of its fraction. All three are integers, which doubles add exactly (based
    on Demmel and Nguyen, 2013). Sums beyond 2**53 remain valid but are subject to rounding error.
    """
    amount = as_column(amount)
    slice_scale = float(2**24)
    integer_part = rint(amount)
    fraction = (amount - integer_part) * slice_scale
    high = rint(fraction)
    low = rint((fraction - high) * slice_scale)
    return null_to_zero(
        F.sum(integer_part) + (F.sum(high) + F.sum(low) / slice_scale) / slice_scale
    )


def add_money(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two ``decimal(38,9)`` amounts, preserving the scale. Return null if either is null.

    Plain ``+`` rounds off the ninth decimal place to allow for a carry, so it is only used as a
    fallback for amounts that need all 29 integer digits.
    """
    left, right = as_column(left), as_column(right)
    exact = left.try_cast("decimal(37,9)") + right.try_cast("decimal(37,9)")
    return coalesce(exact, (left + right).cast(MONEY))


def negate_money(amount: ColumnOrName) -> Column:
    """Negate a ``decimal(38,9)`` amount. Plain unary minus would round it to 34 digits."""
    amount = as_column(amount)
    return coalesce(0 - amount.try_cast("decimal(37,9)"), -amount)


def multiply_money(amount: ColumnOrName, ratio: Decimal) -> Column:
    """Multiply a non-negative ``decimal(38,9)`` by a ratio below 1, rounding down to nine places.

    Plain multiplication would lose several decimal places, so the integer and fractional parts are
    multiplied separately.
    """
    if ratio != round(ratio, 6):
        raise ValueError(f"a share has at most six decimals, unlike {ratio}")
    amount = as_column(amount)
    factor = lit(str(ratio)).cast("decimal(6,6)")
    return add_money(floor(amount) * factor, floor(amount % 1 * factor, 9))


def from_nano(amount: ColumnOrName) -> Column:
    """Convert a fixed-point amount scaled by 1e9 to units, as a double."""
    return as_column(amount).cast("double") / float(NANO_PER_UNIT)


def is_sell(side: ColumnOrName = "side") -> Column:
    """Return whether a fill is a sell. Any side other than ``S``, including null, is a buy."""
    return as_column(side).eqNullSafe("S")


def signed_quantity(quantity: ColumnOrName, side: ColumnOrName = "side") -> Column:
    """Return an integer quantity as an exact decimal, negated for sells. Null becomes 0."""
    size = null_to_zero(quantity).cast(_WIDE_INTEGER)
    return when(is_sell(side), -size).otherwise(size)


def signed_cost(
    quantity: ColumnOrName, price: ColumnOrName, side: ColumnOrName = "side"
) -> Column:
    """Return quantity times price, negated for sells, or null if either is null."""
    return (
        when(is_sell(side), -1.0).otherwise(1.0)
        * as_column(quantity)
        * as_column(price)
    )


def is_material(amount: ColumnOrName, threshold: float) -> Column:
    """Return whether the absolute amount meets the materiality threshold."""
    return F.abs(amount) >= threshold


def simple_interest(
    principal: ColumnOrName, rate: ColumnOrName, days: ColumnOrName, basis: ColumnOrName
) -> Column:
    """Compute simple interest at an annual ``rate``, with ``basis`` days per year."""
    return as_column(days) * as_column(rate) / as_column(basis) * as_column(principal)
