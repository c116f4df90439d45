"""Detect gaps in the hourly metering coverage of feeds and their servers.

Every job first aggregates the lines to one row per feed and day, or per server and hour. The row count per key is
then bounded by the time range, regardless of skew in the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    instr,
    lead,
    least,
    length,
    lit,
    max_by,
    sequence,
    shiftleft,
    stack,
    struct,
    substring,
    when,
)

from meterworks.functions.times import (
    explode_days,
    format_minute,
    to_epoch_hour,
    hour_start,
    in_date_range,
)
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.identifiers import ACCOUNT_CODE, SERVER
from meterworks.operators.joins import lookup_join
from meterworks.operators.records import (
    FEED,
    FEED_DAY_KEY,
    get_hour_bitmask,
    filter_hourly_records,
    tag,
    with_start_time,
)
from meterworks.periods import DayRange, HourRange

_FULL_DAY_MASK = 2**24 - 1


def extract_region(feed: Column) -> Column:
    """Extract the region from a feed name of the form <satellite>_<region>."""
    return substring(feed, instr(feed, "_") + 1, length(feed))


def compute_covered_hour_masks(
    lines: DataFrame, keys: Sequence[str] = tuple(FEED)
) -> DataFrame:
    """Compute `hours`, a bitmask of the hours that have a record, per key and file date."""
    return (
        with_start_time(lines)
        .groupBy(*keys, "file_date")
        .agg(bit_or(get_hour_bitmask()).alias("hours"))
    )


def _compute_missing_hour_masks(
    feeds: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Compute `hours`, a bitmask of the hours with no record, per feed and day. Complete days are omitted."""
    covered_masks = compute_covered_hour_masks(
        lines.filter(in_date_range(col("file_date"), days))
    )
    return (
        feeds.withColumn("file_date", explode_days(days))
        .join(covered_masks, FEED_DAY_KEY, "left")
        .withColumn("hours", _FULL_DAY_MASK - coalesce("hours", lit(0)))
        .filter(col("hours") != 0)
    )


def _explode_set_bits(daily_masks: DataFrame, bitmask: Column) -> DataFrame:
    """Return one row per set bit, with its position (0 to 24) as `bit` and the corresponding epoch hour as `hour`."""
    return (
        daily_masks.withColumn("bit", explode(sequence(lit(0), lit(24))))
        .filter(bit_get(bitmask, "bit") == 1)
        .withColumn("hour", to_epoch_hour(col("file_date"), col("bit")))
    )


def _explode_hours_in_range(daily_masks: DataFrame, hours: HourRange) -> DataFrame:
    return (
        _explode_set_bits(daily_masks, col("hours"))
        .filter(col("hour").between(hours.first, hours.last))
        .select(*FEED, "hour")
    )


def _find_interval_boundaries(daily_masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the start (`step` 1) and exclusive end (`step` -1) of each run of set bits in the daily masks."""
    transitions = col("hours").bitwiseXOR(shiftleft("hours", 1))
    return _explode_set_bits(daily_masks, transitions).select(
        *keys, "hour", (2 * bit_get("hours", "bit") - 1).alias("step")
    )


def _runs(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal intervals, `first` through `last`, where the running sum of `step` is positive."""
    window = Window.partitionBy(*keys).orderBy("hour")
    running_sum = F.sum("step").over(window)
    return (
        boundaries.groupBy(*keys, "hour")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"inside": running_sum > 0, "was_inside": running_sum - col("step") > 0}
        )
        .filter(col("inside") != col("was_inside"))
        .withColumn("last", lead("hour").over(window) - 1)
        .filter("inside")
        .select(*keys, col("hour").alias("first"), "last")
    )


def _to_hour_ranges(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert interval bounds to timestamps and to the text arguments of an hour range collection request."""
    first, last = col("first"), col("last")
    return intervals.select(
        *keys,
        hour_start(first).alias("first_hour"),
        hour_start(last).alias("last_hour"),
        (last - first + 1).cast("bigint").alias("hour_count"),
        format_minute(hour_start(first)).alias("start_text"),
        format_minute(hour_start(last) + expr("INTERVAL 59 MINUTES")).alias("end_text"),
    )


def missing_hours(feeds: DataFrame, lines: DataFrame, hours: HourRange) -> DataFrame:
    """Return the hours in the range for which a feed has no record."""
    return _explode_hours_in_range(
        _compute_missing_hour_masks(feeds, lines, hours.days), hours
    )


def outage_intervals(feeds: DataFrame, lines: DataFrame, hours: HourRange) -> DataFrame:
    """Return each feed's intervals of missing hours in the range, flagging those that reach its end as `ongoing`."""
    outages = _runs(
        _find_interval_boundaries(
            _compute_missing_hour_masks(feeds, lines, hours.days), FEED
        ),
        FEED,
    )
    clipped = outages.withColumn("first", greatest("first", lit(hours.first)))
    clipped = clipped.withColumn("last", least("last", lit(hours.last))).filter(
        col("first") <= col("last")
    )
    return _to_hour_ranges(clipped, FEED).withColumn(
        "ongoing", col("last_hour") == hour_start(lit(hours.last))
    )


def find_region_outages(
    feeds: DataFrame, lines: DataFrame, hours: HourRange
) -> DataFrame:
    """Return the hours in which more than half of a region's feeds have no record."""
    region = extract_region(col("feed")).alias("region")
    missing_counts = (
        missing_hours(feeds, lines, hours)
        .groupBy(region, "hour")
        .agg(count("*").alias("silent_feeds"))
    )
    return (
        lookup_join(
            missing_counts,
            feeds.groupBy(region).agg(count("*").alias("feed_count")),
            ["region"],
        )
        .filter(2 * col("silent_feeds") > col("feed_count"))
        .select(
            "region",
            hour_start(col("hour")).alias("hour_start"),
            "feed_count",
            "silent_feeds",
        )
    )


def compute_range_coverage(ranges: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the covered hour count and first missing hour for each range of `hour_count` hours from `first_hour`.

    Ranges are intersected with their feed's covered intervals, of which there is one more than its outage count, so
    a multi-year range costs no more than a single day.
    """
    covered_intervals = _runs(
        _find_interval_boundaries(
            compute_covered_hour_masks(lines, ["feed"]), ["feed"]
        ),
        ["feed"],
    )
    feed_intervals = covered_intervals.groupBy("feed").agg(
        collect_list(struct("first", "last")).alias("runs")
    )
    first = col("first_hour")
    last = col("first_hour") + col("hour_count") - 1
    intervals = coalesce("runs", array())

    def count_overlap_hours(interval: Column) -> Column:
        return greatest(
            least(interval["last"], last) - greatest(interval["first"], first) + 1,
            lit(0),
        )

    covered_hours = aggregate(
        intervals, lit(0).cast("bigint"), lambda acc, x: acc + count_overlap_hours(x)
    )
    start_interval = get(
        F.filter(intervals, lambda x: first.between(x["first"], x["last"])), 0
    )
    first_missing = coalesce(start_interval["last"] + 1, first)
    return lookup_join(ranges, feed_intervals, ["feed"], "left").select(
        "request_id",
        "feed",
        "hour_count",
        covered_hours.alias("covered_hours"),
        when(first_missing <= last, hour_start(first_missing)).alias("first_missing"),
    )


def recollection_plan(ranges: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the fewest backfill ranges per feed that cover exactly the requested hours with no record."""
    keys = ["feed"]

    def to_boundaries(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        steps = stack(lit(2), start, lit(1), end.cast("int"), lit(-1))
        return intervals.select(*keys, steps.alias("hour", "step"))

    # Merge overlapping requests first, so that one covered hour cancels every request for that hour.
    requested = _runs(
        to_boundaries(ranges, col("first_hour"), col("first_hour") + col("hour_count")),
        keys,
    )
    covered = _find_interval_boundaries(
        compute_covered_hour_masks(lines, keys), keys
    ).withColumn("step", -col("step"))
    return _to_hour_ranges(
        _runs(
            to_boundaries(requested, col("first"), col("last") + 1).unionByName(
                covered
            ),
            keys,
        ),
        keys,
    )


def find_server_gap_intervals(lines: DataFrame, days: DayRange) -> DataFrame:
    """Return the line number, `hour` and account of a server's last record before each gap, with `hours_missed`."""
    records = with_columns_computed_once(
        filter_hourly_records(lines.filter(in_date_range(col("file_date"), days))),
        server=tag(SERVER),
    )
    server_hours = (
        records.filter(col("server") != "")
        .select(
            *FEED_DAY_KEY,
            "server",
            "hour",
            "line_no",
            tag(ACCOUNT_CODE).alias("account_code"),
        )
        .groupBy("server", *FEED_DAY_KEY, "hour")
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("account_code", "line_no").alias("account_code"),
        )
    )
    next_hour = lead("hour").over(Window.partitionBy("server", *FEED).orderBy("hour"))
    return server_hours.withColumn("hours_missed", next_hour - col("hour") - 1).filter(
        col("hours_missed") > 0
    )


def find_server_gaps(lines: DataFrame, days: DayRange) -> DataFrame:
    """Return the missing hours between each server's first and last record, forward-filling the account."""
    hour = col("hour")
    last_missed = col("hour") + col("hours_missed")
    return (
        find_server_gap_intervals(lines, days)
        .withColumn("missing", explode(sequence(hour + 1, last_missed)))
        .select(
            *FEED,
            "server",
            hour_start(col("missing")).alias("missing_hour"),
            hour_start(hour).alias("last_seen"),
            hour_start(last_missed + 1).alias("next_seen"),
            "account_code",
        )
    )
