"""Streaming jobs for incoming usage lines."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    when,
)

from meterworks.functions.times import (
    timestamp_to_epoch_hour,
    to_epoch_hour,
    parse_start_hour,
    hour_start,
    timestamp_literal,
)
from meterworks.operators.findings import MALFORMED_INPUT, MISSING_METADATA
from meterworks.operators.frames import (
    collect_distinct_values,
    is_one_of,
    estimate_num_partitions,
    estimate_row_bytes,
)
from meterworks.operators.quarantine import filter_accepted, with_status
from meterworks.operators.records import (
    FEED,
    FEED_DAY_KEY,
    LINE_KEY,
    REQUIRED_METADATA,
    get_hour_bitmask,
    inspect_lines,
    get_rejection_reason,
    with_start_time,
)
from meterworks.operators.routing import route_by_file_date
from meterworks.periods import EPOCH, ONE_HOUR
from meterworks.session import cached, shuffle_partitions
from meterworks.sinks.versioned import AppendTable, MergeTable
from meterworks.sources.configuration import RegionRules
from meterworks.streaming.runner import append_to_table, for_each_batch
from meterworks.streaming.watched_hours import HourlyCoverageState


def route_records(
    lines: DataFrame, rules: RegionRules, output: str, every: timedelta | None = None
) -> DataFrame:
    """Append each line to the prod or non_prod partition of `<output>/routed_lines`, routed as of its file date."""
    routed_df = route_by_file_date(lines, rules).select(*LINE_KEY, "route", "line")
    return append_to_table(routed_df, output, "routed_lines", every, ["route"])


def watch_missing_hours(
    lines: DataFrame,
    feeds_df: DataFrame,
    start: datetime,
    now: datetime,
    output: str,
    closes_after: timedelta = 2 * ONE_HOUR,
) -> DataFrame:
    """Append a row to `<output>/missing_hours` for each feed and hour since `start` that closes without a record.

    An hour closes once `closes_after` has elapsed since its start. Time advances with the lines' arrival times and
    finally to `now`, so lines must be in arrival order. Late records do not retract a reported gap; the batch audit
    accounts for them. Only the first run uses `start`; later runs resume from the previous run's `now`.
    Expected hours are registered before any line is read, so feeds that never send data are also detected.

    All hours in a backlog are open at once, so state is stored in a table with one row per feed and day. Each
    micro-batch reads and rewrites only the affected days.
    """

    def get_last_closed_hour(timestamp: Column) -> Column:
        return timestamp_to_epoch_hour(
            least(timestamp, timestamp_literal(now)) - lit(closes_after)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_state = HourlyCoverageState(batch_df.sparkSession, output)
        agg_exprs = bit_or("met").alias("met"), F.max("arrived_at").alias("arrived_at")
        with cached(batch_df.groupBy(*FEED_DAY_KEY).agg(*agg_exprs)) as coverage_df:
            (last_closed_hour,) = coverage_df.agg(
                F.max(get_last_closed_hour(col("arrived_at")))
            ).first()
            batch_state.meet(coverage_df)
        if last_closed_hour is not None:
            batch_state.close(last_closed_hour)

    state = HourlyCoverageState(lines.sparkSession, output)
    state.expect(feeds_df, start, now)
    deadline = hour_start(
        to_epoch_hour(col("file_date"), parse_start_hour(col("start_time")))
    ) + lit(closes_after)
    covered_mask = (
        when(col("arrived_at") < deadline, get_hour_bitmask()).otherwise(0).alias("met")
    )
    for_each_batch(
        with_start_time(lines).select(*FEED_DAY_KEY, "arrived_at", covered_mask),
        output,
        "missing_hours",
        process_batch,
    )
    state.close((now - closes_after - EPOCH) // ONE_HOUR)
    return state.gaps()


def count_record_quality(
    lines: DataFrame,
    output: str,
    every: timedelta | None = None,
    required: Sequence[str] = REQUIRED_METADATA,
) -> DataFrame:
    """Count total, malformed and missing-metadata lines per feed and arrival hour in `<output>/record_quality`.

    Each micro-batch adds its counts to the affected days, so out-of-order lines are always counted. The batch ID
    is used as the table version; a batch whose version already exists has been applied and is skipped.
    """
    group_keys = [*FEED, "window_start", "arrival_date"]
    problem_col = col("problem")
    count_exprs = {
        "line_count": count("*"),
        "malformed_count": count_if(problem_col == MALFORMED_INPUT),
        "missing_metadata_count": count_if(problem_col == MISSING_METADATA),
    }
    schema = (
        "process string, feed string, window_start timestamp_ntz, arrival_date date"
    )
    schema += "".join(f", {name} bigint" for name in count_exprs)

    def get_table(df: DataFrame) -> MergeTable:
        return MergeTable(
            df.sparkSession, f"{output}/record_quality", schema, ["arrival_date"]
        )

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= get_table(batch_df).next_version():
            arrived_at = col("arrived_at")
            windowed_df = inspect_lines(batch_df, required).withColumns(
                {
                    "window_start": hour_start(timestamp_to_epoch_hour(arrived_at)),
                    "arrival_date": arrived_at.cast("date"),
                }
            )
            counts_df = windowed_df.groupBy(*group_keys).agg(
                *(expr.alias(name) for name, expr in count_exprs.items())
            )
            get_table(batch_df).merge(counts_df, merge_counts, batch_id)

    for_each_batch(lines, output, "record_quality", process_batch, every)
    return get_table(lines).read().drop("arrival_date")


def deduplicate_lines(
    lines: DataFrame, output: str, every: timedelta | None = None
) -> DataFrame:
    """Append each distinct line to `<output>/first_arrivals` once: records as accepted, other lines as quarantined.

    A resend may come at any time, so no watermark could bound the state. The table itself is the state: a batch is
    compared with the partitions of the file dates it holds, which also makes replays harmless. Each batch gets as
    many tasks as its text and that of those partitions need. It is read twice: for its days and size, and to compare.
    """
    dedup_keys = [*FEED_DAY_KEY, "line"]
    schema = """
        process string, feed string, file_date date, line string, first_arrived_at timestamp_ntz,
        reason string, status string"""

    def get_table(df: DataFrame) -> AppendTable:
        return AppendTable(
            df.sparkSession, f"{output}/first_arrivals", schema, ["file_date", "status"]
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sizes_df = batch_df.select(
            "file_date", estimate_row_bytes(batch_df.select(*dedup_keys)).alias("bytes")
        )
        observation = Observation()
        file_dates = collect_distinct_values(
            sizes_df.observe(observation, F.sum("bytes").alias("bytes")), ["file_date"]
        )
        if not file_dates:
            return
        table = get_table(batch_df)
        date_filter = is_one_of(["file_date"], file_dates)
        num_partitions = estimate_num_partitions(
            table.read().filter(date_filter).select(*dedup_keys),
            observation.get["bytes"],
        )
        is_valid = isnotnull("start_time")
        repartitioned_df = batch_df.repartition(num_partitions, *dedup_keys)
        deduped_df = with_start_time(
            repartitioned_df.groupBy(*dedup_keys).agg(
                F.min("arrived_at").alias("first_arrived_at")
            )
        )
        classified_df = with_status(deduped_df, is_valid).withColumn(
            "reason", when(~is_valid, get_rejection_reason())
        )
        with shuffle_partitions(batch_df.sparkSession, num_partitions):
            table.append_missing(classified_df, dedup_keys, among=date_filter)

    for_each_batch(lines, output, "first_arrivals", process_batch, every)
    return filter_accepted(get_table(lines).read()).drop("reason")
