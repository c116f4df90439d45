"""Streaming queries that process all available data in a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.job_logs import get_active_jobs
from meterworks.plans import inputs
from meterworks.queries.settings import NOW, MONITORING_START
from meterworks.session import make_work_path
from meterworks.sources import TableFolder
from meterworks.streaming import charges, deliveries, jobs, usage


def stream_collect_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect daily files as they arrive, including late and resent files."""
    uploads = TableFolder(spark, data_dir).stream("upload_files", any_order=True)
    return deliveries.collect_files(uploads, make_work_path(spark, "stream-collect"))


def stream_route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming line based on the regions in production as of its file date."""
    tables = TableFolder(spark, data_dir)
    lines = tables.stream("usage_lines", any_order=True)
    rules = inputs.load_region_rules(tables)
    return usage.route_records(lines, rules, make_work_path(spark, "stream-route"))


def stream_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap when an hourly window closes with no records from an audited feed."""
    tables = TableFolder(spark, data_dir)
    lines = tables.stream("usage_lines")
    output = make_work_path(spark, "stream-gaps")
    return usage.watch_missing_hours(
        lines, inputs.load_feeds(tables), MONITORING_START, NOW, output
    )


def stream_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines, malformed lines and lines with missing metadata per feed and hour."""
    lines = TableFolder(spark, data_dir).stream("usage_lines", any_order=True)
    return usage.count_record_quality(lines, make_work_path(spark, "stream-quality"))


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usage records, regardless of how often or how late they are resent."""
    lines = TableFolder(spark, data_dir).stream("usage_lines")
    return usage.deduplicate_lines(
        lines, make_work_path(spark, "stream-first-arrivals")
    )


def stream_stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a job writes no logs for more than ten minutes."""
    logs = TableFolder(spark, data_dir).stream("job_logs")
    return jobs.watch_stale_jobs(logs, NOW, make_work_path(spark, "stream-stale-jobs"))


def stream_job_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and malformed logs for every run, not just the latest."""
    tables = TableFolder(spark, data_dir)
    logs = tables.stream("job_logs", any_order=True)
    active_jobs = get_active_jobs(inputs.load_job_documents(tables))
    return jobs.report_job_errors(
        logs, active_jobs, make_work_path(spark, "stream-job-errors")
    )


def stream_month_to_date_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's daily and month-to-date charges as summaries are posted."""
    summary = TableFolder(spark, data_dir).stream("bill_summary", any_order=True)
    return charges.track_month_to_date(summary, make_work_path(spark, "stream-charges"))
