"""Queries that run the audits and persist their findings, alerts and history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterworks.operators.frames import union_all
from meterworks.periods import (
    ALL_DAY,
    CURRENT_HOUR,
    CURRENT_MONTH,
    PREVIOUS_MONTH,
    UP_TO_NOW,
)
from meterworks.plans import audits, follow_up, ingest
from meterworks.plans.month_end_close import close_month
from meterworks.queries import settings
from meterworks.queries.settings import LAST_MONTH, create_audit_run
from meterworks.session import run_concurrently, make_work_path
from meterworks.sources import TableFolder

_USAGE_FINDING_COLUMNS = [
    "kind",
    "process",
    "feed",
    "file_date",
    "start_time",
    "line_no",
]


def hourly_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every hour of last month for invalid providers, missing files, invalid lines and hours with no records."""
    run = create_audit_run(spark, str(LAST_MONTH))
    result = audits.run_usage_audit(
        TableFolder(spark, data_dir), run, LAST_MONTH.days, ALL_DAY
    )
    return result.findings.select(*_USAGE_FINDING_COLUMNS)


def intraday_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit today's files in two modes: the current hour only, and all hours up to now."""
    tables = TableFolder(spark, data_dir)

    def run_audit(mode: str) -> DataFrame:
        result = audits.run_usage_audit(
            tables, create_audit_run(spark, mode), mode=mode
        )
        return result.findings.select(lit(mode).alias("mode"), *_USAGE_FINDING_COLUMNS)

    return union_all(
        run_concurrently(
            spark, partial(run_audit, CURRENT_HOUR), partial(run_audit, UP_TO_NOW)
        )
    )


def daily_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered daily files for last month, and for this month through yesterday."""
    tables = TableFolder(spark, data_dir)

    def run_audit(scope: str) -> DataFrame:
        result = audits.run_delivery_audit(
            tables, create_audit_run(spark, scope), scope
        )
        return result.findings.select(
            "process", "feed", "file_date", lit(scope).alias("scope"), "kind", "path"
        )

    return union_all(
        run_concurrently(
            spark, partial(run_audit, PREVIOUS_MONTH), partial(run_audit, CURRENT_MONTH)
        )
    )


def job_log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active jobs whose latest log is missing, stale, malformed or reports errors."""
    result = audits.run_job_triage(
        TableFolder(spark, data_dir), create_audit_run(spark, "triage")
    )
    return result.findings.select("kind", "job_id", "path", "position", "message")


def scheduled_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three audits with a shared findings table and outbox, and return each audit's status and recipients."""
    return audits.run_all_audits(
        TableFolder(spark, data_dir), create_audit_run(spark, "scheduled")
    )


def installation_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an installation configured with custom names, and return every finding with its evidence."""
    run = create_audit_run(spark, "report", settings.OTHER_INSTALLATION)
    return audits.report_installation(TableFolder(spark, data_dir), run).drop(
        "job_name"
    )


def job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one alert per failing job for each recipient in the failure group."""
    outbox = audits.post_job_failures(
        TableFolder(spark, data_dir), create_audit_run(spark, "job-failures")
    )
    error_count = col("finding_count").alias("error_count")
    return outbox.select(
        "job_id", "recipient", "sender", "subject", "body", error_count
    )


def delivery_alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one digest per feed with undelivered files for each recipient in the delivery group."""
    outbox = audits.post_delivery_digests(
        TableFolder(spark, data_dir), create_audit_run(spark, "delivery-digests")
    )
    return outbox.select(
        "process", "feed", "recipient", "finding_count", "sender", "subject", "body"
    )


def findings_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated findings history from overlapping usage audits, recording the first run to report each."""
    tables = TableFolder(spark, data_dir)
    history = follow_up.UsageFindingHistory(spark, make_work_path(spark, "history"))
    for run_number, days in enumerate(settings.USAGE_AUDIT_RUNS, start=1):
        history.record_audit(tables, days, run_number)
    return history.read()


def delivery_findings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each daily file was first and last reported missing across audits, and when it arrived."""
    tables = TableFolder(spark, data_dir)
    tracker = follow_up.MissingFileTracker(spark, make_work_path(spark, "tracking"))
    for run_at in settings.DELIVERY_AUDIT_RUNS:
        tracker.record_audit(tables, LAST_MONTH.days.first, run_at)
    return tracker.read()


def findings_incident_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all audit findings since the start of last month into one incident per likely root cause."""
    return follow_up.group_incidents(
        TableFolder(spark, data_dir), create_audit_run(spark, "incidents")
    )


def malformed_input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed usage lines, provider lines, job files and job logs."""
    return ingest.quarantine_malformed(
        TableFolder(spark, data_dir), make_work_path(spark, "quarantine")
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, audit and export last month's data, and return the result of each stage."""
    tables = TableFolder(spark, data_dir)
    output = make_work_path(spark, "close")
    return close_month(
        tables,
        settings.TODAY,
        settings.PRODUCTION_SERVER_PATTERN,
        output,
        settings.SERVER,
    )
