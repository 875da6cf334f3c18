"""Update daily positions incrementally and track restatements caused by late-arriving fills.

A batch is all fills with the same ``insert_time`` date. It is identified by that date and a
fingerprint of its rows, regardless of its file name or the run that ingests it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, desc, explode, get, sequence

from closebook.functions import row_hash
from closebook.functions.amounts import exact_sum, null_to_zero, signed_quantity
from closebook.functions.times import day_of
from closebook.operators.days import Calendar, running_totals
from closebook.operators.joins import lookup
from closebook.operators.reshape import union_by_name
from closebook.plans.trading.fills import POSITION_KEY, QUANTITY, in_market_units
from closebook.session import materialise, new_run_dir
from closebook.sinks.tables import Load, VersionedTable
from closebook.sources.books import read_table

_KEY_SCHEMA = "market string, account string, symbol string"
_POSITIONS_SCHEMA = f"report_day date, {_KEY_SCHEMA}, quantity decimal(38,0)"
_RESTATEMENTS_SCHEMA = f"""arrival_day date, report_day date, {_KEY_SCHEMA}, position_before double,
                    position_after double, late_count bigint"""


class DailyPositions:
    """End-of-day open positions for every day with trades, stored under ``path``.

    A run reads only its batches and the stored partitions from their earliest trade date onward.
    It commits the new positions together with the batch fingerprints, so a run is atomic even if
    it is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._positions = VersionedTable(
            spark, f"{path}/positions", _POSITIONS_SCHEMA, "report_day"
        )
        self._restated = VersionedTable(
            spark, f"{path}/restated", _RESTATEMENTS_SCHEMA, "arrival_day"
        )

    def take_in(self, fills: DataFrame) -> None:
        """Ingest the new batches in ``fills`` in arrival date order.

        Replaying a batch is a no-op. Raises ``ValueError`` if a batch with the same date was
        already applied with different rows.
        """
        arrival_day = day_of("insert_time").alias("arrival_day")
        deltas = materialise(
            fills.groupBy(arrival_day, *POSITION_KEY, "trade_date").agg(
                F.sum(signed_quantity(QUANTITY)).alias("quantity"),
                F.count("*").alias("fills"),
                exact_sum(row_hash(sorted(fills.columns))).alias("hashes"),
            )
        )
        loads = self._new_deliveries(deltas)
        if not loads:
            return
        arrival_days = Calendar(tuple(sorted(loads)))
        deltas = deltas.where(arrival_days.contains("arrival_day"))

        trade_dates = Calendar.of(deltas, "trade_date").days
        later_days = [
            day for day in self._positions.calendar().days if day > trade_dates[0]
        ]
        affected_days = Calendar(tuple(sorted({*trade_dates, *later_days})))
        positions = materialise(self._positions_after(deltas, affected_days))
        self._restated.replace_days(
            arrival_days, _compute_restatements(deltas, positions, affected_days)
        )
        # A null-key placeholder row preserves a day's partition when all positions are flat.
        padded_df = union_by_name(positions, affected_days.to_frame(fills.sparkSession))
        self._positions.replace_days(affected_days, padded_df, list(loads.values()))

    def positions(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return non-zero end-of-day positions for any dates (default: all days with trades)."""
        report_days = (
            Calendar(tuple(sorted(set(days)))) if days else self._positions.calendar()
        )
        position = in_market_units("quantity").alias("position")
        return self._stored_on(report_days).select(
            "report_day", *POSITION_KEY, position
        )

    def restatements(self) -> DataFrame:
        """Return the historical positions changed by each batch, with before and after values."""
        return self._restated.read(Calendar(tuple(sorted(self._applied()))))

    def _applied(self) -> dict[date, str]:
        return {
            date.fromisoformat(name.split()[0]): name
            for name in self._positions.loads()
        }

    def _new_deliveries(self, deltas: DataFrame) -> dict[date, Load]:
        applied_loads, new_loads = self._applied(), {}
        for day, count, checksum in (
            deltas.groupBy("arrival_day").sum("fills", "hashes").collect()
        ):
            load_name = f"{day} {count}_{checksum}"
            if day not in applied_loads:
                new_loads[day] = Load(load_name)
            elif applied_loads[day] != load_name:
                raise ValueError(
                    f"the delivery of {day} has been applied with other rows"
                )
        return new_loads

    def _stored_on(self, days: Calendar) -> DataFrame:
        """Return positions as of each day, using the latest partition on or before it."""
        stored_days = self._positions.calendar()
        df = self._positions.read(stored_days.in_force_on(days.days)).where(
            "quantity IS NOT NULL"
        )
        next_day = get(
            stored_days.as_array(), stored_days.count_before("report_day") + 1
        )
        report_day = days.each_day_in("report_day", next_day).alias("report_day")
        return df.select(report_day, *POSITION_KEY, "quantity")

    def _positions_after(self, deltas: DataFrame, days: Calendar) -> DataFrame:
        cumulative_df = running_totals(
            deltas, POSITION_KEY, "trade_date", {"quantity": F.sum("quantity")}
        )
        cumulative_df = cumulative_df.withColumn(
            "report_day", days.each_day_in("valid_from", "valid_until")
        )
        return (
            union_by_name(self._stored_on(days), cumulative_df)
            .groupBy("report_day", *POSITION_KEY)
            .agg(F.sum("quantity").alias("quantity"))
            .where(col("quantity") != 0)
        )


def _compute_restatements(
    deltas: DataFrame, positions: DataFrame, days: Calendar
) -> DataFrame:
    """Compute each batch's changes to days before its arrival, working back from new positions."""
    aggregations = {"change": F.sum("quantity"), "late_count": F.sum("fills")}
    last_day = date_sub(coalesce("valid_until", "arrival_day"), 1)
    changes = (
        deltas.where(col("trade_date") < col("arrival_day"))
        .transform(
            running_totals, ["arrival_day", *POSITION_KEY], "trade_date", aggregations
        )
        .where(col("change") != 0)
        .withColumn("report_day", explode(sequence("valid_from", last_day)))
        .withColumn("stored_day", days.latest_by("report_day"))
    )
    final_positions = positions.withColumnRenamed("report_day", "stored_day")

    newest_first = Window.partitionBy("report_day", *POSITION_KEY).orderBy(
        desc("arrival_day")
    )
    quantity_before = null_to_zero("quantity") - F.sum("change").over(newest_first)
    return lookup(changes, final_positions, ["stored_day", *POSITION_KEY]).select(
        "arrival_day",
        "report_day",
        *POSITION_KEY,
        in_market_units(quantity_before).alias("position_before"),
        in_market_units(quantity_before + col("change")).alias("position_after"),
        "late_count",
    )


def late_fill_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all batches, the last in a separate run, and return the restatements."""
    fills = read_table(spark, data_dir, "fills")
    arrival_days = Calendar.of(fills, day_of("insert_time"))
    is_last_batch = Calendar(arrival_days.days[-1:]).contains(day_of("insert_time"))
    store = DailyPositions(spark, new_run_dir(spark, "daily-positions"))
    store.take_in(fills.where(~is_last_batch))
    store.take_in(fills.where(is_last_batch))
    return store.restatements()
