"""Parse job definitions and XML logs to determine which jobs should run and audit their latest runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat_ws,
    count,
    format_string,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from meterworks.functions.export_format import fill_null_text
from meterworks.functions.times import timestamp_literal
from meterworks.functions.xml_documents import (
    ERROR,
    parse_job_entries,
    parse_log_content,
)
from meterworks.operators.findings import (
    JOB_ERROR,
    MALFORMED_INPUT,
    MISSING_DIRECTORY,
    MISSING_LOG,
    STALE_LOG,
    union_findings,
)
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.listing import filter_entries_under, flag_listed
from meterworks.sources.schemas import LOG_TREE

JOB_NAMESPACE = "urn:example:jobs"

# Error report template, formatted with the error's timestamp and text.
ERROR_REPORT = "Timestamp: %s Message: %s"

# Jobs run every five minutes, so if the latest log is older than this, runs are being skipped.
MAX_LOG_AGE = timedelta(seconds=600)


def parse_job_files(job_files: DataFrame, namespace: str = JOB_NAMESPACE) -> DataFrame:
    """Add `entries`, the jobs each file defines. For malformed XML it is null and `reason` holds the parse error."""
    parsed = with_columns_computed_once(
        job_files, parsed=parse_job_entries(col("xml"), namespace)
    )
    return parsed.select(
        *job_files.columns, col("parsed.content").alias("entries"), "parsed.reason"
    )


def get_job_definitions(documents: DataFrame) -> DataFrame:
    """Count the definitions per job id in the output of `parse_job_files`, and flag whether any is active."""
    entries = documents.select(inline("entries")).dropna(subset="id")
    return entries.groupBy(col("id").alias("job_id")).agg(
        count("*").alias("definition_count"),
        bool_or(col("active").eqNullSafe("true")).alias("active"),
    )


def get_active_jobs(documents: DataFrame) -> DataFrame:
    return get_job_definitions(documents).filter("active").select("job_id")


def get_latest_logs(logs: DataFrame) -> DataFrame:
    """Return each job's log count and its latest log's timestamp and path, breaking ties by greatest path."""
    latest = F.max(struct("modified_at", "path"))
    return logs.groupBy("job_id").agg(
        count("*").alias("log_count"),
        latest["path"].alias("newest_path"),
        latest["modified_at"].alias("newest_at"),
    )


def is_stale(modified_at: Column, now: datetime, max_age: timedelta) -> Column:
    return modified_at < timestamp_literal(now - max_age)


def parse_logs(logs: DataFrame, level: str | None = None) -> DataFrame:
    """Parse each log's `job_name` and `messages`, optionally filtered by `level`. Flag `malformed` logs with a `reason`."""
    return with_columns_computed_once(
        logs, parsed=parse_log_content(col("xml"), level)
    ).select(
        "path",
        "job_id",
        "modified_at",
        isnotnull("parsed.reason").alias("malformed"),
        "parsed.reason",
        "parsed.content.job_name",
        "parsed.content.messages",
    )


def explode_messages(parsed_logs: DataFrame) -> DataFrame:
    """Explode the output of `parse_logs` to one row per message. A malformed log yields one row with no message."""
    messages = parsed_logs.select(
        *parsed_logs.drop("messages").columns, inline_outer("messages")
    )
    return messages.filter(col("malformed") | isnotnull("position"))


def extract_log_messages(logs: DataFrame, level: str | None = None) -> DataFrame:
    """Return one row per message, optionally filtered by `level`. A malformed log yields one row flagged `malformed`."""
    return explode_messages(parse_logs(logs, level))


def _format_error_report(timestamp: Column, text: Column) -> Column:
    return format_string(ERROR_REPORT, fill_null_text(timestamp), fill_null_text(text))


def summarize_logs(parsed_logs: DataFrame) -> DataFrame:
    """Summarize each log from `parse_logs` with its message count and its formatted `errors` in log order."""
    errors = F.filter("messages", lambda message: message["is_error"])
    reports = transform(
        errors,
        lambda error: _format_error_report(
            error["message_time"], error["message_text"]
        ),
    )
    summaries = parsed_logs.withColumns(
        {"message_count": array_size("messages").cast("bigint"), "errors": reports}
    )
    return summaries.drop("modified_at", "messages")


def build_log_findings(logs: DataFrame) -> DataFrame:
    """Return one job_error finding per error message and one malformed_input finding per unparseable log."""
    return extract_log_messages(logs, ERROR).select(
        "path",
        "position",
        "job_id",
        "job_name",
        when(col("malformed"), MALFORMED_INPUT).otherwise(JOB_ERROR).alias("kind"),
        when(
            ~col("malformed"),
            _format_error_report(col("message_time"), col("message_text")),
        ).alias("message"),
        "reason",
    )


def audit_latest_logs(
    jobs: DataFrame, logs: DataFrame, now: datetime, max_age: timedelta = MAX_LOG_AGE
) -> DataFrame:
    """Return findings for the `jobs` whose latest log is missing, stale or malformed, or contains errors.

    The latest log is selected using only timestamps and paths. A filter pushed down to the scan excludes stale logs
    from parsing, and no XML is shuffled.
    """
    latest_logs = get_latest_logs(logs).withColumnRenamed("newest_path", "path")
    recent_findings = build_log_findings(
        logs.filter(~is_stale(col("modified_at"), now, max_age))
    )
    kind = (
        when(isnull("path"), MISSING_LOG)
        .when(is_stale(col("newest_at"), now, max_age), STALE_LOG)
        .otherwise(col("kind"))
    )
    return (
        jobs.join(latest_logs, "job_id", "left")
        .join(recent_findings, ["job_id", "path"], "left")
        .select(
            kind.alias("kind"),
            "job_id",
            "job_name",
            "path",
            "position",
            "message",
            "reason",
        )
        .dropna(subset="kind")
    )


def triage_jobs(
    documents: DataFrame,
    logs: DataFrame,
    listing: DataFrame,
    now: datetime,
    max_age: timedelta = MAX_LOG_AGE,
) -> DataFrame:
    """Return findings for malformed job files and for active jobs whose latest log fails the audit."""
    file_findings = documents.filter(isnull("entries")).select(
        lit(MALFORMED_INPUT).alias("kind"), "path", "reason"
    )
    log_findings = audit_latest_logs(get_active_jobs(documents), logs, now, max_age)
    log_dir = concat_ws("/", lit(LOG_TREE), "job_id")
    flagged_findings = flag_listed(
        log_findings, log_dir, filter_entries_under(listing, LOG_TREE), "has_directory"
    )
    is_missing_directory = (col("kind") == MISSING_LOG) & ~col("has_directory")
    kind = when(is_missing_directory, MISSING_DIRECTORY).otherwise(col("kind"))
    return union_findings(file_findings, flagged_findings.withColumn("kind", kind))


def compute_log_freshness(
    documents: DataFrame,
    logs: DataFrame,
    now: datetime,
    max_age: timedelta = MAX_LOG_AGE,
) -> DataFrame:
    """Return the latest log and a `stale` flag for every job that is defined or has logs, including inactive jobs."""
    return (
        get_job_definitions(documents)
        .join(get_latest_logs(logs), "job_id", "full")
        .fillna({"definition_count": 0, "active": False, "log_count": 0})
        .withColumn("stale", is_stale(col("newest_at"), now, max_age))
    )
