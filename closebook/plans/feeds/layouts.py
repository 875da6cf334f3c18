"""Balance feed layouts and normalisation. A new feed type needs only config, not a new job."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, upper, when

from closebook.functions.accounts import UNREALIZED
from closebook.functions.amounts import add_money
from closebook.functions.text import null_to_empty
from closebook.sources.books import read_table

LAYOUTS_SETTING = "spark.closebook.feedLayouts"
READING_KEY = ("account", "endpoint", "currency", "balance_type", "sub_key")


@dataclass(frozen=True)
class FeedLayout:
    """Rules for interpreting the ``balance_feeds`` rows of one ``shape``.

    Attributes:
        balance_columns: The columns that add up to the balance.
        currency: The currency of all rows, for a feed that does not specify one.
        sub_key_is_type: Whether ``sub_key`` is the balance type.
        untyped_sub_keys: The ``sub_key`` values that denote an ordinary balance instead of a type.
        has_unrealized: Whether each row produces a second reading for unrealized profit.
        summed: Whether rows with the same timestamp sum to one balance, e.g. a vault's bays.
        whole_snapshot: Whether each poll is a full snapshot, so omitted balances no longer exist.
        never_stale: Whether a reading remains valid until the next one, regardless of its age.
    """

    shape: str
    balance_columns: Sequence[str] = ("amount",)
    currency: str | None = None
    sub_key_is_type: bool = False
    untyped_sub_keys: Sequence[str] = ()
    has_unrealized: bool = False
    summed: bool = False
    whole_snapshot: bool = False
    never_stale: bool = False


FEED_LAYOUTS = (
    FeedLayout("spot", balance_columns=("amount", "locked")),
    FeedLayout("margin"),
    FeedLayout("wallet", sub_key_is_type=True, untyped_sub_keys=("exchange",)),
    FeedLayout("typed", sub_key_is_type=True, whole_snapshot=True),
    FeedLayout("futures", has_unrealized=True),
    FeedLayout("swap", has_unrealized=True),
    FeedLayout("equity", currency="USD", never_stale=True),
    FeedLayout("vault", summed=True),
)


def load_feed_layouts(spark: SparkSession) -> list[FeedLayout]:
    """Return the default layouts, extended or overridden by ``spark.closebook.feedLayouts``.

    The setting is a JSON list such as ``[{"shape": "staking", "currency": "ETH"}]``.
    """
    custom_layouts = [
        FeedLayout(**entry)
        for entry in json.loads(spark.conf.get(LAYOUTS_SETTING, "[]"))
    ]
    return list(
        {layout.shape: layout for layout in (*FEED_LAYOUTS, *custom_layouts)}.values()
    )


def has_layout(
    layouts: Sequence[FeedLayout], predicate: Callable[[FeedLayout], object]
) -> Column:
    """Return whether a row's ``shape`` matches a layout that satisfies ``predicate``."""
    shapes = [layout.shape for layout in layouts if predicate(layout)]
    return col("shape").isin(shapes) if shapes else lit(False)


def normalise_feed_rows(
    feeds_df: DataFrame, layouts: Sequence[FeedLayout]
) -> DataFrame:
    """Normalise the rows of all layouts to a common schema, in one scan and without a shuffle.

    Duplicates are kept, and summed layouts are not aggregated yet. Rows with an unknown ``shape``
    or without a timestamp or currency are dropped. Extra columns are passed through.
    """

    def case_by_layout(
        get_expr: Callable[[FeedLayout], Column | None], default: Column
    ) -> Column:
        result = default
        for layout in layouts:
            if (override := get_expr(layout)) is not None:
                result = when(col("shape") == layout.shape, override).otherwise(result)
        return result

    main_reading = _reading_struct(
        case_by_layout(_layout_balance_type, lit("")),
        case_by_layout(_layout_balance, col("amount")),
    )
    readings = when(
        has_layout(layouts, lambda layout: layout.has_unrealized),
        array(main_reading, _reading_struct(lit(UNREALIZED), col("unrealized"))),
    ).otherwise(array(main_reading))
    is_summed = has_layout(layouts, lambda layout: layout.summed)
    return (
        feeds_df.where(has_layout(layouts, lambda _: True) & col("as_of").isNotNull())
        .withColumns(
            {
                "currency": case_by_layout(_layout_currency, upper("currency")),
                "sub_key": when(is_summed, "").otherwise(null_to_empty("sub_key")),
            }
        )
        .where(col("currency").isNotNull())
        .select("*", inline(readings))
        .drop("amount", "locked", "unrealized")
    )


def feed_readings(feeds_df: DataFrame, layouts: Sequence[FeedLayout]) -> DataFrame:
    """Return the deduplicated readings of all feeds.

    A single aggregation both totals the summed layouts and deduplicates the others, because only
    the others include their balance in the grouping key.
    """
    is_summed = has_layout(layouts, lambda layout: layout.summed)
    balance = col("balance")
    normalised_df = normalise_feed_rows(feeds_df, layouts)
    base_cols = [
        "account",
        "endpoint",
        "shape",
        "currency",
        "balance_type",
        "sub_key",
        "as_of",
    ]
    keys = [
        *base_cols,
        *(
            name
            for name in normalised_df.columns
            if name not in (*base_cols, "balance")
        ),
    ]
    return (
        normalised_df.groupBy(*keys, when(~is_summed, balance).alias("as_polled"))
        .agg(F.sum(when(is_summed, balance)).alias("as_summed"))
        .select(*keys, coalesce("as_polled", "as_summed").alias("balance"))
    )


def _reading_struct(balance_type: Column, balance: Column) -> Column:
    return struct(balance_type.alias("balance_type"), balance.alias("balance"))


def _layout_currency(layout: FeedLayout) -> Column | None:
    return lit(layout.currency) if layout.currency else None


def _layout_balance(layout: FeedLayout) -> Column | None:
    if tuple(layout.balance_columns) == ("amount",):
        return None
    return reduce(add_money, map(col, layout.balance_columns))


def _layout_balance_type(layout: FeedLayout) -> Column | None:
    if not layout.sub_key_is_type:
        return None
    sub_key = null_to_empty("sub_key")
    return when(sub_key.isin("", *layout.untyped_sub_keys), "").otherwise(sub_key)


def balance_feed_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of all balance feeds, normalised to a common schema."""
    return feed_readings(
        read_table(spark, data_dir, "balance_feeds"), load_feed_layouts(spark)
    )
