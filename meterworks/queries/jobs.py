"""Queries over job definitions and job logs."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import coverage, job_history, job_logs
from meterworks.plans import ingest, inputs, learning
from meterworks.queries.settings import LOGGED_HOURS, NOW, RISK_TRAINED_AT
from meterworks.session import make_work_path
from meterworks.sources import TableFolder


def job_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all XML logs and write one row per message."""
    messages = ingest.flatten_job_logs(
        TableFolder(spark, data_dir), make_work_path(spark, "log-messages")
    )
    return messages.select(
        "path",
        "position",
        "job_id",
        "job_name",
        "message_type",
        "message_time",
        "message_text",
    )


def job_log_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every defined or logged job with its latest log, exposing inactive and undefined jobs that still run."""
    tables = TableFolder(spark, data_dir)
    return job_logs.compute_log_freshness(
        inputs.load_job_documents(tables), tables.read("job_logs"), NOW
    )


def job_daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs that failed or wrote a malformed log, per job and day."""
    return job_history.compute_daily_reliability(
        inputs.job_logs(TableFolder(spark, data_dir))
    )


def job_run_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's typical run interval, its missed runs, and whether it is overdue based on that interval."""
    return job_history.compute_run_cadence(
        TableFolder(spark, data_dir).read("job_logs"), NOW
    )


def job_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's episodes of consecutive failures and their time to recovery."""
    return job_history.find_failure_episodes(
        inputs.job_logs(TableFolder(spark, data_dir))
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize error frequency and scope by signature, grouping messages that differ only in numbers."""
    return job_history.error_signatures(inputs.job_logs(TableFolder(spark, data_dir)))


def missing_hour_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the cause of each recent missing hour from the feed's collection job logs for that hour."""
    tables = TableFolder(spark, data_dir)
    missing_hours = coverage.missing_hours(
        inputs.load_feeds(tables), inputs.usage_lines(tables), LOGGED_HOURS
    )
    return job_history.explain_missing_hours(
        missing_hours, inputs.job_logs(tables), LOGGED_HOURS
    )


def job_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model as of `RISK_TRAINED_AT`, and return each later run's failure probability and actual outcome."""
    return learning.score_failure_risk(
        TableFolder(spark, data_dir), RISK_TRAINED_AT, make_work_path(spark, "risk")
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a mined template to every log message, and flag messages with rare templates."""
    return learning.mine_log_templates(
        TableFolder(spark, data_dir), make_work_path(spark, "log-templates")
    )
