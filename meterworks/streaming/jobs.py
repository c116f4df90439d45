"""Streaming checks on incoming job logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window

from meterworks.operators.job_logs import MAX_LOG_AGE, build_log_findings
from meterworks.operators.joins import lookup_join
from meterworks.streaming.runner import (
    ClockedStream,
    append_to_table,
    to_event_time,
    format_interval,
)


def report_job_errors(
    logs_df: DataFrame,
    active_jobs_df: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Append errors and malformed logs from every run of the active jobs to `<output>/job_findings`."""
    findings_df = lookup_join(build_log_findings(logs_df), active_jobs_df, ["job_id"])
    return append_to_table(
        findings_df.drop("job_name"), output, "job_findings", every
    ).drop("reason")


def watch_stale_jobs(
    logs_df: DataFrame, now: datetime, output: str, max_age: timedelta = MAX_LOG_AGE
) -> DataFrame:
    """Append an alert to `<output>/stale_jobs` each time a job writes no log for longer than `max_age`.

    Logs must arrive in time order. The watermark follows their timestamps up to `now`, and later logs are deferred
    to a later run. Each job's logs are grouped into session windows with a gap duration of `max_age`, and each
    session closed by the watermark produces one alert.
    """
    # Add 1 microsecond: Spark closes a session when the watermark reaches its end, but the gap must exceed max_age.
    events_df = logs_df.select(
        "job_id",
        "modified_at",
        to_event_time(col("modified_at") + lit(timedelta(microseconds=1))),
    )
    stream = ClockedStream(logs_df.sparkSession, output, "stale_jobs", now)
    return stream.append(
        stream.paced(events_df, logs_df.select("modified_at"), lag=timedelta(0))
        .groupBy("job_id", session_window("event_time", format_interval(max_age)))
        .agg(F.max("modified_at").alias("last_log_at"))
        .dropna(subset="last_log_at")
        .select(
            "job_id",
            "last_log_at",
            (col("last_log_at") + lit(max_age)).alias("stale_at"),
        )
    )
