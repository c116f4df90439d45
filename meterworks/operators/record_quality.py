"""Data quality checks on usage records: missing metadata, wrong dates, double metering and late arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
)

from meterworks.functions.csv_fields import field_at, has_fields
from meterworks.functions.times import (
    format_day,
    parse_start_hour,
    hour_start,
    seconds_between,
)
from meterworks.operators.frames import get_matching_labels, with_columns_computed_once
from meterworks.operators.identifiers import SERVER
from meterworks.operators.records import (
    FEED,
    LINE_KEY,
    REQUIRED_METADATA,
    START_DATE_FIELD,
    filter_hourly_records,
    filter_valid_records,
    tag,
)

DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
# Limits each quantile's rank error to 0.1% of the group size.
_QUANTILE_ACCURACY = 1_000


def metadata_gap_sources(
    lines: DataFrame, required_metadata: Sequence[str] = REQUIRED_METADATA
) -> DataFrame:
    """Return affected and total record counts and the affected date range per feed, server and missing field."""
    line = col("line")
    missing_names = get_matching_labels(
        **{name: ~has_fields(line, [name]) for name in required_metadata}
    )
    records = with_columns_computed_once(
        filter_valid_records(lines),
        server=tag(SERVER),
        lacked=when(~has_fields(line, required_metadata), missing_names),
    )

    def build_missing_stats(name: str):
        affected_date = when(array_contains("lacked", name), col("file_date"))
        return struct(
            lit(name).alias("missing_name"),
            count(affected_date).alias("lacking_records"),
            count("*").alias("total_records"),
            F.min(affected_date).alias("first_date"),
            F.max(affected_date).alias("last_date"),
        )

    server_stats = records.groupBy(*FEED, "server").agg(
        array(*map(build_missing_stats, required_metadata)).alias("gaps")
    )
    return server_stats.select(*FEED, "server", inline("gaps")).filter(
        col("lacking_records") > 0
    )


def find_misdated_records(lines: DataFrame) -> DataFrame:
    """Return records whose start date differs from the file date, or whose start time is invalid or not on the hour."""
    start_time = col("start_time")
    time_status = (
        when(parse_start_hour(start_time).isNotNull(), "on_hour")
        .when(start_time.rlike(r"^([01][0-9]|2[0-3])(:[0-5][0-9]){2}\z"), "off_hour")
        .otherwise("invalid")
    )
    wrong_date = col("start_date") != format_day(col("file_date"))
    return (
        with_columns_computed_once(
            filter_valid_records(lines),
            start_date=field_at(col("line"), START_DATE_FIELD),
        )
        .select(
            *LINE_KEY,
            "start_date",
            start_time,
            wrong_date.alias("wrong_date"),
            time_status.alias("time_status"),
        )
        .filter(col("wrong_date") | (col("time_status") != "on_hour"))
    )


def double_metered_hours(lines: DataFrame) -> DataFrame:
    """Return start times at which a server has records in multiple feeds and may be billed twice."""
    group_keys = ["server", "file_date", "start_time"]
    records = with_columns_computed_once(
        filter_valid_records(lines), server=tag(SERVER)
    ).filter(col("server") != "")
    return (
        records.groupBy(*group_keys)
        .agg(
            sort_array(collect_set("feed")).alias("feeds"),
            count("*").alias("record_count"),
        )
        .filter(size("feeds") > 1)
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds from a record's hour to its arrival, per feed and per process."""
    delay = seconds_between(hour_start(col("hour")), col("arrived_at"))
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_hourly_records(lines)
        .select(*FEED, delay.alias("delay"))
        .groupingSets([FEED, ["process"]], *FEED)
        .agg(
            count("*").alias("record_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
