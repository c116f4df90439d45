"""Hourly usage audit: check that every audited feed has a daily file with a valid record for each hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from meterworks.functions.csv_fields import has_fields
from meterworks.functions.times import explode_days, format_start_time, in_date_range
from meterworks.operators.deliveries import to_upload_process
from meterworks.operators.findings import (
    INVALID_PROVIDER,
    MALFORMED_INPUT,
    MISSING_DIRECTORY,
    MISSING_FILE,
    MISSING_HOUR,
    MISSING_METADATA,
    NO_PROVIDERS,
    union_findings,
)
from meterworks.operators.frames import get_matching_labels, union_all
from meterworks.operators.joins import lookup_join
from meterworks.operators.listing import (
    filter_entries_under,
    filter_files_under,
    flag_listed,
)
from meterworks.operators.providers import INVALID, MALFORMED, get_audited_feeds
from meterworks.operators.records import (
    FEED,
    FEED_DAY_KEY,
    LINE_KEY,
    REQUIRED_METADATA,
    build_daily_file_path,
    get_hour_bitmask,
    inspect_lines,
    get_rejection_reason,
)
from meterworks.periods import DayRange
from meterworks.sources.schemas import COLLECTOR_TREE, UPLOAD_TREE

PRESENT = "present"
PROVIDER_LIST = "providers"


def _build_feed_directory_path() -> Column:
    return concat_ws("/", lit(COLLECTOR_TREE), *FEED)


def get_feed_file_status(
    feeds: DataFrame, listing: DataFrame, days: DayRange
) -> DataFrame:
    """Return one row per feed and day with its `file_status`: present, missing_file or missing_directory."""
    flagged_feeds = flag_listed(
        feeds,
        _build_feed_directory_path(),
        filter_entries_under(listing, COLLECTOR_TREE),
        "has_directory",
    )
    expected_files = flagged_feeds.withColumn("file_date", explode_days(days))
    flagged_files = flag_listed(
        expected_files,
        build_daily_file_path(COLLECTOR_TREE),
        filter_files_under(listing, COLLECTOR_TREE),
        "has_file",
    )
    status = (
        when(~col("has_directory"), MISSING_DIRECTORY)
        .when(col("has_file"), PRESENT)
        .otherwise(MISSING_FILE)
    )
    return flagged_files.select(*FEED_DAY_KEY, status.alias("file_status"))


def audit_providers(providers: DataFrame) -> DataFrame:
    """Unreadable lines of the provider list, names of no known process, and a list that names nobody."""
    status = col("status")
    invalid_providers = providers.filter(status.isin(MALFORMED, INVALID)).select(
        when(status == MALFORMED, MALFORMED_INPUT)
        .otherwise(INVALID_PROVIDER)
        .alias("kind"),
        col("provider_name").alias("feed"),
        when(status == MALFORMED, col("line_no")).alias("line_no"),
        when(status == MALFORMED, col("line")).alias("record"),
        col("parse_error").alias("reason"),
    )
    no_providers = providers.agg(count("provider_name").alias("names")).filter(
        col("names") == 0
    )
    findings = union_all(
        [
            invalid_providers.distinct(),
            no_providers.select(lit(NO_PROVIDERS).alias("kind")),
        ]
    )
    return findings.withColumn("path", lit(PROVIDER_LIST))


def _extract_line_evidence(
    lines: DataFrame, required_metadata: Sequence[str]
) -> DataFrame:
    """Emit a file-level row (null `line_no`) with each line's hour bitmask, plus a line-level row if it is invalid."""
    null_line_no = lit(None).cast("bigint")
    line_numbers = when(isnull("problem"), array(null_line_no)).otherwise(
        array(null_line_no, "line_no")
    )
    line_level_cols = (
        when(isnotnull("line_no"), col(name)).alias(name)
        for name in ("problem", "line")
    )
    return (
        inspect_lines(lines, required_metadata)
        .select(
            *FEED_DAY_KEY,
            "problem",
            "line",
            get_hour_bitmask().alias("hours"),
            explode(line_numbers).alias("line_no")
        )
        .select(*LINE_KEY, "hours", *line_level_cols)
    )


def _with_finding_details(
    findings: DataFrame, required_metadata: Sequence[str]
) -> DataFrame:
    """Add each finding's path and, for invalid lines, the missing metadata names or rejection reason."""
    kind = col("kind")
    missing_names = get_matching_labels(
        **{name: ~has_fields(col("line"), [name]) for name in sorted(required_metadata)}
    )
    detail_cols = {
        "path": when(kind == MISSING_DIRECTORY, _build_feed_directory_path()).otherwise(
            build_daily_file_path(COLLECTOR_TREE)
        ),
        "missing_names": when(kind == MISSING_METADATA, missing_names),
        "reason": when(kind == MALFORMED_INPUT, get_rejection_reason()),
    }
    return findings.withColumns(detail_cols).withColumnRenamed("line", "record")


def audit_feeds(
    feeds: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    days: DayRange,
    hours: range,
    required_metadata: Sequence[str] = REQUIRED_METADATA,
) -> DataFrame:
    """Audit `feeds` on `days` for missing directories and files, invalid lines, and expected `hours` with no record.

    The lines are read once, and only one row per file and one per invalid line is shuffled.
    """
    expected_files = get_feed_file_status(feeds, listing, days).withColumn(
        "hours", lit(0)
    )
    missing_path_checks = (
        when(bool_or(col("file_status") == kind), kind)
        for kind in (MISSING_DIRECTORY, MISSING_FILE)
    )
    audit_rows = (
        union_all(
            [
                _extract_line_evidence(
                    lines.filter(in_date_range(col("file_date"), days)),
                    required_metadata,
                ),
                expected_files,
            ]
        )
        .groupBy(*LINE_KEY, "problem", "line")
        .agg(
            bit_or("hours").alias("hours"),
            coalesce("problem", *missing_path_checks).alias("fault"),
        )
    )
    # Check each row once for its own `fault` (null hour). Also check file-level rows once per expected hour.
    null_hour = array(lit(None).cast("int"))
    expected_hours = sequence(lit(hours[0]), lit(hours[-1]))
    hours_to_check = when(
        isnull("line_no"), concat(null_hour, expected_hours)
    ).otherwise(null_hour)
    kind = when(isnull("hour"), col("fault")).when(
        bit_get("hours", "hour") == 0, MISSING_HOUR
    )
    findings = (
        lookup_join(audit_rows, feeds, FEED)
        .withColumn("hour", explode(hours_to_check))
        .select(
            kind.alias("kind"),
            *LINE_KEY,
            "line",
            format_start_time(col("hour")).alias("start_time")
        )
        .dropna(subset="kind")
    )
    return _with_finding_details(findings, required_metadata)


def audit_usage(
    providers: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    days: DayRange,
    hours: range,
    required_metadata: Sequence[str] = REQUIRED_METADATA,
) -> DataFrame:
    """All findings about the provider list and about its feeds on `days`, expecting a record in each of `hours`."""
    feed_findings = audit_feeds(
        get_audited_feeds(providers), listing, lines, days, hours, required_metadata
    )
    return union_findings(audit_providers(providers), feed_findings)


def feed_day_readiness(
    feeds: DataFrame, listing: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Report whether each feed's daily file exists, covers all hours, has no invalid lines and was delivered."""
    file_stats = (
        inspect_lines(lines.filter(in_date_range(col("file_date"), days)))
        .groupBy(*FEED_DAY_KEY)
        .agg(
            bit_count(bit_or(get_hour_bitmask())).alias("covered_hours"),
            count("problem").alias("bad_lines"),
        )
    )
    upload_path = build_daily_file_path(
        UPLOAD_TREE, process=to_upload_process(col("process"))
    )
    files = flag_listed(
        get_feed_file_status(feeds, listing, days),
        upload_path,
        filter_files_under(listing, UPLOAD_TREE),
        "delivered",
    )
    is_complete = (col("covered_hours") == 24) & (col("bad_lines") == 0)
    is_ready = (col("file_status") == PRESENT) & col("delivered") & is_complete
    return (
        files.join(file_stats, FEED_DAY_KEY, "left")
        .fillna(0, ["covered_hours", "bad_lines"])
        .select(
            *FEED_DAY_KEY,
            "file_status",
            "covered_hours",
            "bad_lines",
            "delivered",
            is_ready.alias("ready")
        )
    )
