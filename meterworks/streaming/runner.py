"""Helpers for running streaming queries and advancing their watermarks."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import least, lit
from pyspark.sql.streaming import DataStreamWriter

from meterworks import storage
from meterworks.functions.times import timestamp_literal
from meterworks.operators.frames import create_single_row_df, union_all
from meterworks.periods import EPOCH
from meterworks.session import get_fixed_partition_count, shuffle_partitions
from meterworks.sinks.tables import read_table
from meterworks.sinks.versioned import VersionedTable

# Watermarks start at 1970 and would silently drop rows from a machine whose clock was set earlier. Event time is
# therefore shifted forward by exactly 2000 years, which keeps the day and hour readable in Spark's progress reports.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def to_event_time(timestamp: Column) -> Column:
    """Convert a timestamp to the shifted `event_time` column used for watermarks and windows."""
    return (timestamp + lit(_EVENT_TIME_OFFSET)).cast("timestamp").alias("event_time")


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for watermarks and windows."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    every: timedelta | None,
) -> None:
    writer = writer.queryName(f"{output}/{name}").option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=format_interval(every))
    )
    # A streaming query clones the session on start, which permanently fixes its number of state store partitions.
    with shuffle_partitions(spark, get_fixed_partition_count(spark)):
        query = writer.start()
    query.awaitTermination()


def append_to_table(
    rows: DataFrame,
    output: str,
    name: str,
    every: timedelta | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to the Parquet table `<output>/<name>` with exactly-once semantics, and return the table."""
    spark = rows.sparkSession
    path = f"{output}/{name}"
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    _run_query(spark, writer, output, name, every)
    return read_table(spark, path, rows.schema)


def for_each_batch(
    rows: DataFrame,
    output: str,
    name: str,
    apply: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> None:
    """Call `apply` with each micro-batch and its ID. It must be idempotent: the last batch is replayed after a crash."""
    _run_query(
        rows.sparkSession, rows.writeStream.foreachBatch(apply), output, name, every
    )


class HeartbeatSource:
    """A stream of heartbeats that a job writes for itself, once for each new value of `now`.

    Event time only advances when data arrives, so a stream cannot detect inactivity on its own. Heartbeats record
    the expected input and the current time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = VersionedTable(spark, path, schema)

    def stream(self) -> DataFrame:
        table = self._table
        return table.spark.readStream.schema(table.schema).parquet(
            f"{storage.escape_glob(table.path)}/version=*"
        )

    def last_time(self) -> datetime | None:
        versions = self._table.versions()
        return EPOCH + timedelta(microseconds=versions[-1]) if versions else None

    def add(self, now: datetime, rows: DataFrame) -> None:
        """Emit `rows` as a heartbeat, unless one already exists at or after `now`."""
        last_heartbeat = self.last_time()
        if last_heartbeat is None or last_heartbeat < now:
            self._table.commit(rows, (now - EPOCH) // timedelta(microseconds=1))


class ClockedStream:
    """A stream that appends closed windows to `<output>/<name>`, driven by a logical clock that stops at `now`."""

    def __init__(self, spark: SparkSession, output: str, name: str, now: datetime):
        self._output = output
        self._name = name
        self._now = now
        self._ticks = HeartbeatSource(
            spark, f"{output}/ticks/{name}_clock", "event_time timestamp"
        )

    def paced(
        self, events_df: DataFrame, arrivals_df: DataFrame, lag: timedelta
    ) -> DataFrame:
        """Apply an `event_time` watermark that trails the clock by `lag`, regardless of the events' own timestamps.

        The clock follows `arrivals_df`, a stream with a single timestamp column, and is capped at `now`. Spark uses
        the minimum watermark across its inputs, so future-dated events stay in state and do not close windows early.
        Clock rows are null in every column except `event_time`.
        """
        clock_df = arrivals_df.select(
            to_event_time(least(arrivals_df[0], timestamp_literal(self._now)))
        )
        # Add heartbeats to both inputs: after a restart, an input with no rows would hold back the watermark.
        heartbeats_df = self._ticks.stream()
        inputs = [(events_df, "0 seconds"), (clock_df, format_interval(lag))]
        return union_all(
            union_all([df, heartbeats_df]).withWatermark("event_time", delay)
            for df, delay in inputs
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Process the backlog, then advance the clock to `now`. Advancing first would make the backlog late data."""
        append_to_table(rows, self._output, self._name)
        self._ticks.add(
            self._now,
            create_single_row_df(rows.sparkSession).select(
                to_event_time(timestamp_literal(self._now))
            ),
        )
        return append_to_table(rows, self._output, self._name)
