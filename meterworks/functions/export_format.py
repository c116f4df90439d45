"""The plain-text export format for invoicing: comma-separated values with no quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_format,
    initcap,
    lit,
    replace,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from meterworks.functions.times import format_day

# Placeholder for null values in exports and alert messages.
NULL_TEXT = "None"

# Above this scale, casting to string may use scientific notation, depending on the session's ANSI mode.
_MAX_PLAIN_SCALE = 6


def format_decimal(amount: Column, scale: int) -> Column:
    """Format a decimal of the given scale in fixed-point notation, with trailing zeros and a digit before the point."""
    if scale <= _MAX_PLAIN_SCALE:
        return amount.cast("string")
    return call_function("format_number", amount, lit("0." + "0" * scale))


def quote_text(text: Column) -> Column:
    """Wrap the text in double quotes without escaping. Nulls stay null."""
    return concat(lit('"'), text, lit('"'))


def fill_null_text(text: Column) -> Column:
    return coalesce(text, lit(NULL_TEXT))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value for export: dates as yyyyMMdd, timestamps with fractional seconds only when nonzero."""
    if isinstance(data_type, DateType):
        return format_day(value)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return replace(date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), lit(".000000"))
    if isinstance(data_type, DecimalType):
        return format_decimal(value, data_type.scale)
    if isinstance(data_type, BooleanType):
        return initcap(value.cast("string"))
    return value.cast("string")


def format_export_line(
    values: list[tuple[Column, DataType]], null_text: str = NULL_TEXT
) -> Column:
    """Build one export line from (value, data type) pairs."""
    return concat_ws(
        ",", *(coalesce(format_value(*value), lit(null_text)) for value in values)
    )
