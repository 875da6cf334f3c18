"""The futures market calendar and value dates for futures fills."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from closebook.functions.times import cut_day, day_of
from closebook.operators.business_days import BusinessDays, Roll
from closebook.operators.days import Calendar
from closebook.period import DEFAULT_CUT
from closebook.plans.positions.futures import futures_fills
from closebook.plans.trading.instruments import with_definition


def get_market_days(daily_marks: DataFrame) -> BusinessDays:
    """Infer futures business days from settlement dates, as there is no holiday calendar."""
    settlements = daily_marks.where(col("source") == "settlement")
    return BusinessDays(Calendar.of(settlements, "mark_date"))


def value_dates(
    fills: DataFrame,
    instruments: DataFrame,
    market_days: BusinessDays,
    cutoff: time = DEFAULT_CUT,
    roll_convention: Roll = Roll.FOLLOWING,
) -> DataFrame:
    """Compute each futures fill's ``value_date`` by rolling its cutoff date to a business day.

    Also returns the previous and next business days, and ``business_days_left`` through contract
    expiry (0 on or after expiry, null if there is no expiry). The fills are not shuffled.
    """
    days_to_expiry = market_days.count("value_date", day_of("expiration_time"))
    return (
        with_definition(futures_fills(fills), instruments, ["expiration_time"])
        .withColumn("cut_day", cut_day("fill_time", cutoff))
        .withColumn("value_date", market_days.roll("cut_day", roll_convention))
        .select(
            "tid",
            "account",
            "symbol",
            "cut_day",
            "value_date",
            market_days.advance("value_date", -1).alias("previous_day"),
            market_days.advance("value_date", 1).alias("next_day"),
            when(days_to_expiry < 0, 0)
            .otherwise(days_to_expiry)
            .alias("business_days_left"),
        )
    )
