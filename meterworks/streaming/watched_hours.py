"""State for missing-hour detection, persisted across micro-batches and runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from meterworks.functions.times import explode_days, to_epoch_hour, hour_start
from meterworks.operators.frames import repartition_for_explode
from meterworks.operators.records import FEED, FEED_DAY_KEY
from meterworks.periods import HourRange
from meterworks.sinks.versioned import MergeTable, VersionedTable
from meterworks.streaming.runner import HeartbeatSource


def _hours_before_mask(epoch_hour: int) -> Column:
    """Return a bitmask of the hours in `file_date` that precede `epoch_hour`."""
    num_hours = least(
        greatest(epoch_hour - to_epoch_hour(col("file_date"), lit(0)), lit(0)), lit(24)
    )
    return call_function("shiftleft", lit(1), num_hours) - 1


class HourlyCoverageState:
    """Tracks expected and covered hours as two bitmasks per feed and day, along with the gaps reported so far.

    Every operation is idempotent, so it can be retried after an interruption. Bits are never cleared, and gaps are
    committed with the last closed epoch hour as their version, so reporting gaps and recording progress is atomic.
    """

    FEED = "process string, feed string"

    def __init__(self, spark: SparkSession, output: str):
        coverage_schema = f"{self.FEED}, file_date date, expected int, met int"
        self._runs = HeartbeatSource(spark, f"{output}/ticks/watched_feeds", self.FEED)
        self._days = MergeTable(
            spark, f"{output}/watched_hours", coverage_schema, ["file_date"]
        )
        self._gaps = VersionedTable(
            spark, f"{output}/missing_hours", f"{self.FEED}, hour_start timestamp_ntz"
        )

    def expect(self, feeds_df: DataFrame, start: datetime, now: datetime) -> None:
        """Mark each feed's hours as expected, from the previous run's `now` (initially `start`) through `now`."""
        last_run_time = self._runs.last_time()
        if (last_run_time < now) if last_run_time else (start <= now):
            hours = HourRange.of(last_run_time or start, now)
            feed_days_df = repartition_for_explode(feeds_df).select(
                *FEED, explode_days(hours.days).alias("file_date")
            )
            expected_mask = _hours_before_mask(hours.last + 1) - _hours_before_mask(
                hours.first
            )
            self._set(
                feed_days_df.withColumns({"expected": expected_mask, "met": lit(0)})
            )
            self._runs.add(now, feeds_df)

    def meet(self, coverage_df: DataFrame) -> None:
        """Record the covered hours (`met`) for each feed and day, including hours that are not yet expected."""
        self._set(
            coverage_df.filter(col("met") != 0).select(
                *FEED_DAY_KEY, lit(0).alias("expected"), "met"
            )
        )

    def close(self, last_hour: int) -> None:
        """Close open hours through epoch hour `last_hour` and report their gaps, reading only the affected days."""
        closed_hours = self._gaps.versions()
        epoch_day = unix_date("file_date")
        closing_mask = _hours_before_mask(last_hour + 1)
        date_filter = epoch_day <= last_hour // 24
        if closed_hours:
            if last_hour <= closed_hours[-1]:
                return
            closing_mask = closing_mask - _hours_before_mask(closed_hours[-1] + 1)
            date_filter = date_filter & (epoch_day >= (closed_hours[-1] + 1) // 24)
        missing_mask = (
            col("expected").bitwiseAND(closing_mask).bitwiseAND(bitwise_not("met"))
        )
        gaps_df = (
            self._days.read()
            .filter(date_filter & (missing_mask != 0))
            .withColumn("hour", explode(sequence(lit(0), lit(23))))
            .filter(bit_get(missing_mask, "hour") == 1)
            .withColumn(
                "hour_start", hour_start(to_epoch_hour(col("file_date"), col("hour")))
            )
        )
        self._gaps.commit(gaps_df, last_hour)

    def gaps(self) -> DataFrame:
        return self._gaps.read()

    def _set(self, masks_df: DataFrame) -> None:
        agg_exprs = [bit_or(name).alias(name) for name in ("expected", "met")]
        self._days.merge(
            masks_df,
            lambda existing_df, updates_df: existing_df.unionByName(updates_df)
            .groupBy(*FEED_DAY_KEY)
            .agg(*agg_exprs),
        )
