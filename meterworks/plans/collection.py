"""Incrementally load daily files into one table of lines, where each delivery supersedes the previous one."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    struct,
    trunc,
)

from meterworks.functions.times import in_date_range
from meterworks.operators.deliveries import (
    DELIVERY,
    DELIVERY_PROCESSES,
    filter_collectable_deliveries,
    explode_delivery_lines,
    get_latest_deliveries,
)
from meterworks.operators.frames import is_one_of
from meterworks.operators.records import FEED_DAY_KEY
from meterworks.periods import DayRange, format_compact_day
from meterworks.session import cached
from meterworks.sinks.versioned import AppendTable

# A delivery key is bounded in size: two directory names of at most 255 bytes each, a date and a timestamp.
MAX_BROADCAST_DELIVERIES = 500_000


def _with_join_hint(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint a broadcast join for a small set of delivery keys, otherwise a shuffle hash join to avoid sorting text."""
    return keys.hint(
        "broadcast" if key_count <= MAX_BROADCAST_DELIVERIES else "shuffle_hash"
    )


class CollectedFiles:
    """Table of lines from the latest delivery of each daily file, partitioned by file date.

    A run writes only new or redelivered files, then records them in a ledger with one row per delivery. The ledger
    determines which delivery is read, so a redelivery fully replaces the file, even if it is empty, and lines from a
    run interrupted before the ledger commit are never visible. A day's folders are compacted as they accumulate,
    which also removes superseded deliveries.
    """

    FILE = "process string, feed string, file_date date"

    def __init__(self, spark: SparkSession, destination: str):
        lines_schema = (
            f"{self.FILE}, line_no bigint, line string, delivered_at timestamp_ntz"
        )
        ledger_schema = f"{self.FILE}, delivered_at timestamp_ntz, line_count bigint, line_bytes bigint, file_month date"
        self._ledger = AppendTable(
            spark, f"{destination}/collected_files", ledger_schema, ["file_month"]
        )
        self._lines = AppendTable(
            spark,
            f"{destination}/collected_lines",
            lines_schema,
            ["file_date"],
            self._ledger,
        )

    def exists(self) -> bool:
        return bool(self._ledger.versions())

    def files(self) -> DataFrame:
        """Return the latest delivery time, line count and byte count of each collected file, including empty files."""
        latest_entry = F.max(struct("delivered_at", "line_count", "line_bytes")).alias(
            "newest"
        )
        return (
            self._ledger.read()
            .groupBy(*FEED_DAY_KEY)
            .agg(latest_entry)
            .select(*FEED_DAY_KEY, "newest.*")
        )

    def lines(self, days: DayRange | None = None) -> DataFrame:
        """Return the collected lines for `days` (default: all), numbered from 1 within each file."""
        date_filter = in_date_range(col("file_date"), days) if days else lit(True)
        return self._without_replaced(
            date_filter, self._lines.read().filter(date_filter).dropna(subset="line_no")
        )

    def collect(self, deliveries: DataFrame) -> None:
        """Load each file's latest delivery from the dated `deliveries`, if it is newer than the stored one.

        Deliveries are selected by timestamp only. As long as their keys can be broadcast, file contents are shuffled
        only to deduplicate deliveries that are listed more than once.
        """
        existing_df = self._ledger.read().select(
            *FEED_DAY_KEY, col("delivered_at").alias("held_from")
        )
        latest_df = get_latest_deliveries(deliveries)
        is_loaded = [
            *(latest_df[name] == existing_df[name] for name in FEED_DAY_KEY),
            latest_df["delivered_at"] <= existing_df["held_from"],
        ]
        with cached(
            latest_df.join(existing_df, is_loaded, "left_anti")
        ) as new_deliveries:
            agg_exprs = count("*").alias("files"), F.max("copies").alias("copies")
            daily_stats = new_deliveries.groupBy("file_date").agg(*agg_exprs).collect()

            def extract_lines(condition: Column) -> DataFrame:
                keys = _with_join_hint(
                    new_deliveries.filter(condition),
                    sum(row.files for row in daily_stats),
                )
                return explode_delivery_lines(
                    deliveries.join(keys, DELIVERY, "left_semi")
                )

            lines = extract_lines(col("copies") == 1)
            if any(row.copies > 1 for row in daily_stats):
                lines = lines.union(extract_lines(col("copies") > 1).distinct())
            if daily_stats:
                self._store(
                    lines, new_deliveries, [(row.file_date,) for row in daily_stats]
                )

    def _store(
        self, lines: DataFrame, deliveries: DataFrame, day_partitions: list[tuple]
    ) -> None:
        version = self._ledger.next_version()
        self._lines.append(
            lines,
            day_partitions,
            keep=partial(
                self._without_replaced, is_one_of(["file_date"], day_partitions)
            ),
        )
        line_bytes = coalesce(F.sum(octet_length("line")), lit(0)).alias("line_bytes")
        lines_by_delivery = self._lines.read_versions([version]).groupBy(*DELIVERY)
        entries = lines_by_delivery.agg(
            count("line").alias("line_count"), line_bytes
        ).join(deliveries, DELIVERY, "left_semi")
        month_partitions = list({(day.replace(day=1),) for (day,) in day_partitions})
        self._ledger.append(
            entries.withColumn("file_month", trunc("file_date", "month")),
            month_partitions,
        )

    def _without_replaced(self, date_filter: Column, lines: DataFrame) -> DataFrame:
        """Drop lines from superseded deliveries. These are usually few enough to broadcast, avoiding a line shuffle."""
        delivery_times = (
            self._ledger.read()
            .filter(date_filter)
            .groupBy(*FEED_DAY_KEY)
            .agg(collect_set("delivered_at").alias("times"))
        )
        earlier_times = explode(array_remove("times", array_max("times"))).alias(
            "delivered_at"
        )
        superseded_keys = delivery_times.select(*FEED_DAY_KEY, earlier_times)
        if not (key_count := superseded_keys.count()):
            return lines
        return lines.join(
            _with_join_hint(superseded_keys, key_count), DELIVERY, "left_anti"
        ).select(lines.columns)


def filter_deliveries_by_days(
    uploads: DataFrame, days: DayRange, processes: Sequence[str] = DELIVERY_PROCESSES
) -> DataFrame:
    """Return the deliveries of daily files dated within `days`."""
    # Daily file names sort by date, so this predicate is pushed down to the scan and skips other days' contents.
    name_filter = col("file_name").between(
        f"{format_compact_day(days.first)}.txt", f"{format_compact_day(days.last)}.txt"
    )
    return filter_collectable_deliveries(uploads.filter(name_filter), processes)


def collect_daily_files(
    uploads: DataFrame,
    days: DayRange,
    destination: str,
    processes: Sequence[str] = DELIVERY_PROCESSES,
) -> DataFrame:
    """Load the daily files for `days` into the table at `destination`, creating it if needed; return their lines."""
    table = CollectedFiles(uploads.sparkSession, destination)
    table.collect(filter_deliveries_by_days(uploads, days, processes))
    return table.lines(days)
