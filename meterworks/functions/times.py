"""Column expressions for dates, hours and timestamps. Timestamps are timezone-naive and in UTC.

Hour-based jobs use epoch hours, the number of hours since 1970-01-01 00:00, so that consecutive runs and
gaps can be found with integer arithmetic.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    date_format,
    explode,
    floor,
    get,
    lit,
    make_dt_interval,
    nullifzero,
    sequence,
    split,
    substring,
    timestamp_diff,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from meterworks.periods import EPOCH, DayRange, HourRange

MICROS_PER_SECOND = 1_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return floor(
        micros_between(start, end).cast("decimal(19,0)") / MICROS_PER_SECOND
    ).cast("bigint")


def in_date_range(day: Column, days: DayRange) -> Column:
    return day.between(lit(days.first), lit(days.last))


def explode_days(days: DayRange) -> Column:
    """Explode each row into one row per day in the range."""
    return explode(sequence(lit(days.first), lit(days.last)))


def explode_hours(hours: HourRange) -> Column:
    """Explode each row into one row per epoch hour in the range."""
    return explode(sequence(lit(hours.first), lit(hours.last)))


def to_epoch_hour(day: Column, hour: Column) -> Column:
    return unix_date(day) * 24 + hour


def timestamp_to_epoch_hour(timestamp: Column) -> Column:
    """Return the epoch hour that contains the timestamp."""
    return to_epoch_hour(timestamp.cast("date"), F.hour(timestamp))


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_literal(EPOCH) + make_dt_interval(hours=epoch_hour)


def _start_times() -> Column:
    return split(lit(",".join(f"{hour:02d}:00:00" for hour in range(24))), ",")


def parse_start_hour(start_time: Column) -> Column:
    """Parse the hour from a start time in strict HH:00:00 format, or return null."""
    return nullifzero(array_position(_start_times(), start_time)).cast("int") - 1


def format_start_time(hour: Column) -> Column:
    return get(_start_times(), hour)


def try_make_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from its parts, or return null if they are invalid or the year is outside 1 to 9999."""
    return when(
        year.between(1, 9999),
        try_make_timestamp_ntz(year, month, day, hour, minute, lit(0)),
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    return try_make_timestamp(year, month, day, lit(0), lit(0)).cast("date")


def _parse_int_at(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def parse_minute(text: Column) -> Column:
    """Parse a timestamp in strict yyyyMMddHHmm format, or return null."""
    parts = [
        _parse_int_at(text, 1, 4),
        *(_parse_int_at(text, start, 2) for start in (5, 7, 9, 11)),
    ]
    return when(text.rlike(r"^[0-9]{12}\z"), try_make_timestamp(*parts))


def format_minute(timestamp: Column) -> Column:
    return date_format(timestamp, "yyyyMMddHHmm")


def format_day(day: Column) -> Column:
    return date_format(day, "yyyyMMdd")


def daily_file_name(day: Column) -> Column:
    return concat(format_day(day), lit(".txt"))


def daily_file_date(file_name: Column) -> Column:
    """Parse the date from a file name in strict yyyyMMdd.txt format, or return null if the name or date is invalid."""
    parts = (
        _parse_int_at(file_name, 1, 4),
        _parse_int_at(file_name, 5, 2),
        _parse_int_at(file_name, 7, 2),
    )
    return when(file_name.rlike(r"^[0-9]{8}\.txt\z"), try_make_date(*parts))
