"""Parse and validate raw usage lines.

The line format is `feed,start date,end date,start time,end time,n,<n tags>,m,<m measures>`. A valid record has
at least four fields and no unclosed quote. A record with a start time of HH:00:00 covers hour HH.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    size,
    when,
)

from meterworks.functions.csv_fields import (
    field_after,
    field_at,
    has_fields,
    quotes_closed,
    split_fields,
)
from meterworks.functions.times import daily_file_name, to_epoch_hour, parse_start_hour
from meterworks.operators.findings import MALFORMED_INPUT, MISSING_METADATA
from meterworks.operators.frames import with_columns_computed_once

FEED = ["process", "feed"]
FEED_DAY_KEY = [*FEED, "file_date"]
FEED_HOUR_KEY = [*FEED, "hour"]
LINE_KEY = [*FEED_DAY_KEY, "line_no"]

# 1-based field positions within a line.
START_DATE_FIELD = 2
START_TIME_FIELD = 4
TAG_COUNT_FIELD = 6

# Metadata names required in every record.
REQUIRED_METADATA = ("ActionInProgress", "NetworkZone", "TemplateName")


def tag(name: str) -> Column:
    """Return a tag's value: the field following the first field equal to `name`."""
    return field_after(col("line"), name)


def build_daily_file_path(
    *parent_dirs: str, process: Column | str = "process"
) -> Column:
    """Build the path `<parent_dirs>/<process>/<feed>/<yyyyMMdd>.txt` from a row's process, feed and file date."""
    return concat_ws(
        "/", *map(lit, parent_dirs), process, "feed", daily_file_name(col("file_date"))
    )


def get_rejection_reason() -> Column:
    """Return the rejection reason for a line already known to be malformed."""
    return when(quotes_closed(col("line")), "too_few_fields").otherwise(
        "unclosed_quote"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `fields` and `start_time` for valid records, and `parse_error` for malformed lines."""
    values = col("_values")
    is_valid = size(values) >= START_TIME_FIELD
    return with_columns_computed_once(lines, _values=split_fields(col("line"))).select(
        *lines.columns,
        when(is_valid, values).alias("fields"),
        get(values, START_TIME_FIELD - 1).alias("start_time"),
        when(values.isNull(), "unclosed_quote")
        .when(~is_valid, "too_few_fields")
        .alias("parse_error"),
    )


def with_start_time(lines: DataFrame) -> DataFrame:
    """Add `start_time`, which is null if and only if the line is malformed."""
    return with_columns_computed_once(
        lines, start_time=field_at(col("line"), START_TIME_FIELD)
    )


def filter_valid_records(lines: DataFrame) -> DataFrame:
    return with_start_time(lines).filter(col("start_time").isNotNull())


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their rejection `reason`."""
    rejected = with_start_time(lines).filter(col("start_time").isNull())
    return rejected.select(*lines.columns, get_rejection_reason().alias("reason"))


def filter_hourly_records(lines: DataFrame) -> DataFrame:
    """Return records that start on the hour, with the epoch hour added as `hour`."""
    epoch_hour = to_epoch_hour(col("file_date"), parse_start_hour(col("start_time")))
    return with_columns_computed_once(with_start_time(lines), hour=epoch_hour).filter(
        col("hour").isNotNull()
    )


def get_hour_bitmask() -> Column:
    """Encode a record's hour as a 24-bit mask (0 if it has none), so daily coverage aggregates into one integer."""
    return coalesce(
        call_function("shiftleft", lit(1), parse_start_hour(col("start_time"))), lit(0)
    )


def inspect_lines(
    lines: DataFrame, required_metadata: Sequence[str] = REQUIRED_METADATA
) -> DataFrame:
    """Add `start_time` and `problem`, which flags malformed input or missing metadata and is otherwise null."""
    is_malformed = col("start_time").isNull()
    is_missing_metadata = ~has_fields(col("line"), required_metadata)
    problem = when(is_malformed, MALFORMED_INPUT).when(
        is_missing_metadata, MISSING_METADATA
    )
    return with_columns_computed_once(with_start_time(lines), problem=problem)
