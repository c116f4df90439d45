"""Export the hourly timestamps in a range as text, to drive an hour-by-hour collection backfill."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from meterworks.errors import InvalidArgument
from meterworks.operators.frames import create_single_row_df
from meterworks.operators.requests import (
    HOUR_RANGE_TOOL,
    parse_hour_ranges,
    hourly_spine,
)
from meterworks.plans.stored_query import to_export_lines
from meterworks.session import configure
from meterworks.sinks.tables import replace_text


def write_hour_list(spark: SparkSession, start: str, end: str, output: str) -> None:
    """Overwrite `<output>/hours` with the sorted hourly timestamps from `start` through `end` (both yyyyMMddHHmm)."""
    request_fields = {
        "request_id": 1,
        "tool": HOUR_RANGE_TOOL,
        "feed": None,
        "start_text": start,
        "end_text": end,
    }
    request = create_single_row_df(configure(spark)).withColumns(
        {name: lit(value) for name, value in request_fields.items()}
    )
    error = parse_hour_ranges(request).select("error").first().error
    if error:
        raise InvalidArgument(
            f"the range from {start!r} to {end!r} is refused: {error}"
        )
    replace_text(
        to_export_lines(hourly_spine(request).select("instant").orderBy("instant")),
        f"{output}/hours",
    )
