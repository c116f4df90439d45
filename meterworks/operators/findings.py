"""Shared schema and report formatting for audit findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, concat_ws, lit, replace

from meterworks.operators.frames import column_or_null, union_all

USAGE_AUDIT = "usage"
DELIVERY_AUDIT = "delivery"
JOB_AUDIT = "jobs"

NO_PROVIDERS = "no_providers"
INVALID_PROVIDER = "invalid_provider"
MISSING_DIRECTORY = "missing_directory"
MISSING_FILE = "missing_file"
MISSING_HOUR = "missing_hour"
MISSING_METADATA = "missing_metadata"
MALFORMED_INPUT = "malformed_input"
MISSING_LOG = "missing_log"
STALE_LOG = "stale_log"
JOB_ERROR = "job_error"

FINDING_COLUMNS = {
    "kind": "string",
    "process": "string",
    "feed": "string",
    "file_date": "date",
    "start_time": "string",
    "line_no": "bigint",
    "job_id": "string",
    "job_name": "string",
    "path": "string",
    "position": "int",
    "message": "string",
    # Diagnostics: the offending line, its missing metadata, and the reason an input cannot be parsed.
    "record": "string",
    "missing_names": "array<string>",
    "reason": "string",
}


def union_findings(*check_results: DataFrame) -> DataFrame:
    """Union check results into the findings schema. Columns that do not apply to a finding's kind are null."""
    findings = union_all(check_results)
    return findings.select(
        [
            column_or_null(findings, name, data_type)
            for name, data_type in FINDING_COLUMNS.items()
        ]
    )


def format_report_lines(findings: DataFrame) -> DataFrame:
    """Format each finding and its diagnostics as a readable `line`, sorted by location. Line breaks are escaped."""

    def add_label(label: str, value: Column | str) -> Column:
        return concat(lit(f"{label} "), value)

    parts = [
        concat_ws(" ", "kind", "path"),
        add_label("job", "job_id"),
        add_label("feed", "feed"),
        add_label("day", col("file_date").cast("string")),
        add_label("hour", "start_time"),
        add_label("line", col("line_no").cast("string")),
        add_label("lacks", array_join("missing_names", ", ")),
        add_label("because", "reason"),
        "message",
        add_label("record", "record"),
    ]
    line = replace(
        replace(concat_ws(" | ", *parts), lit("\r"), lit(r"\r")), lit("\n"), lit(r"\n")
    )
    sorted_findings = findings.orderBy(
        "path", "job_id", "feed", "file_date", "start_time", "line_no", "position"
    )
    return sorted_findings.select(line.alias("line"))
