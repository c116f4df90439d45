"""Validate a table of tool requests and expand each into its requested days or hours.

An invalid request yields one row with its `error` and does not affect other requests. `periods` applies the same
rules to the arguments of a single run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    day,
    explode_outer,
    hour,
    isnotnull,
    isnull,
    last_day,
    lit,
    make_dt_interval,
    month,
    sequence,
    timestamp_diff,
    when,
    year,
)

from meterworks.functions.times import (
    timestamp_to_epoch_hour,
    parse_minute,
    try_make_date,
    format_start_time,
)
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.sequences import replicate_rows
from meterworks.periods import (
    ALL_DAY,
    CURRENT_MONTH,
    MONTH_NUMBERS,
    PREVIOUS_MONTH,
    UP_TO_NOW,
)

HOUR_RANGE_TOOL = "hour_range"
DELIVERY_AUDIT_TOOL = "delivery_audit"
USAGE_AUDIT_TOOL = "usage_audit"


def _filter_by_tool(requests: DataFrame, tool: str) -> DataFrame:
    return requests.filter(col("tool") == tool)


def _if_valid(value: Column) -> Column:
    return when(isnull("error"), value)


def parse_hour_ranges(requests: DataFrame) -> DataFrame:
    """Parse each hour range request into its `start`, first epoch hour and hour count, or an `error`."""
    start, end = col("start"), col("end")
    range_requests = _filter_by_tool(requests, HOUR_RANGE_TOOL)
    parsed = with_columns_computed_once(
        range_requests,
        start=parse_minute(col("start_text")),
        end=parse_minute(col("end_text")),
    )
    error = (
        when(start.isNull(), "invalid_start")
        .when(end.isNull(), "invalid_end")
        .when(end <= start, "end_not_after_start")
    )
    return parsed.withColumn("error", error).select(
        "request_id",
        "feed",
        "error",
        _if_valid(start).alias("start"),
        _if_valid(timestamp_to_epoch_hour(start)).alias("first_hour"),
        _if_valid(timestamp_diff("HOUR", start, end) + 1).alias("hour_count"),
    )


def parse_feed_ranges(requests: DataFrame) -> DataFrame:
    """Return the valid hour ranges that specify a feed to backfill."""
    return parse_hour_ranges(requests).filter(isnull("error") & isnotnull("feed"))


def hourly_spine(requests: DataFrame) -> DataFrame:
    """Expand each range into hourly timestamps from start through end, preserving the start's minute offset."""
    ranges = parse_hour_ranges(requests).select(
        "request_id", "error", "start", "hour_count"
    )
    steps = replicate_rows(ranges, coalesce("hour_count", lit(1)), "step")
    timestamp = col("start") + make_dt_interval(hours=col("step").cast("int"))
    return steps.select("request_id", timestamp.alias("instant"), "error")


def delivery_request_days(requests: DataFrame) -> DataFrame:
    """Expand each delivery audit request into its dates: a day, a month, PREMON, or CURMON through yesterday."""
    month_arg = col("month_arg")
    day_arg = col("day_arg")
    today = col("requested_at").cast("date")
    is_numeric_month = month_arg.isin(*MONTH_NUMBERS)
    is_month_to_date = (month_arg == CURRENT_MONTH) & day_arg.isNull()
    anchor_date = (
        when(is_month_to_date, date_sub(today, 1))
        .when(month_arg == CURRENT_MONTH, today)
        .when(month_arg == PREVIOUS_MONTH, add_months(today, -1))
    )
    start_date = try_make_date(
        when(is_numeric_month, col("year_arg")).otherwise(year(anchor_date)),
        when(is_numeric_month, month_arg.try_cast("int")).otherwise(month(anchor_date)),
        coalesce(day_arg, lit(1)),
    )
    end_date = (
        when(day_arg.isNotNull(), col("first"))
        .when(is_month_to_date, anchor_date)
        .otherwise(last_day("first"))
    )
    error = (
        when(
            month_arg.isNull()
            | ~(is_numeric_month | month_arg.isin(PREVIOUS_MONTH, CURRENT_MONTH)),
            "invalid_month",
        )
        .when(is_numeric_month & isnull("year_arg"), "no_year")
        .when(isnull("first"), "invalid_date")
    )
    return (
        with_columns_computed_once(
            _filter_by_tool(requests, DELIVERY_AUDIT_TOOL), first=start_date
        )
        .withColumn("error", error)
        .select(
            "request_id",
            explode_outer(_if_valid(sequence("first", end_date))).alias("audit_date"),
            "error",
        )
    )


def usage_request_hours(requests: DataFrame) -> DataFrame:
    """Expand each usage audit request into its date and expected start times. Defaults come from `requested_at`."""
    month_arg = col("month_arg")
    mode = col("hours_arg")
    requested_at = col("requested_at")
    audit_date = try_make_date(
        coalesce("year_arg", year(requested_at)),
        coalesce(month_arg.try_cast("int"), month(requested_at)),
        coalesce("day_arg", day(requested_at)),
    )
    has_invalid_argument = ~month_arg.isin(*MONTH_NUMBERS) | ~mode.isin(
        ALL_DAY, UP_TO_NOW
    )
    error = when(has_invalid_argument, "invalid_argument").when(
        isnull("day"), "invalid_date"
    )
    first_hour = when(mode.isNull(), hour(requested_at)).otherwise(0)
    last_hour = when(mode == ALL_DAY, 23).otherwise(hour(requested_at))
    return (
        with_columns_computed_once(
            _filter_by_tool(requests, USAGE_AUDIT_TOOL), day=audit_date
        )
        .withColumn("error", error)
        .withColumn("hour", explode_outer(_if_valid(sequence(first_hour, last_hour))))
        .select(
            "request_id",
            format_start_time(col("hour")).alias("start_time"),
            _if_valid(col("day")).alias("audit_date"),
            "error",
        )
    )
