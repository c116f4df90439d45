"""Analyze each job's full log history: reliability, cadence, failure episodes, recurring errors and root causes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from meterworks.functions.times import (
    timestamp_to_epoch_hour,
    hour_start,
    timestamp_literal,
    seconds_between,
)
from meterworks.functions.xml_documents import ERROR, count_errors_and_warnings
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.job_logs import extract_log_messages
from meterworks.operators.records import FEED
from meterworks.operators.sequences import with_range_buckets, with_previous_row
from meterworks.periods import HourRange
from meterworks.session import materialize

# The job that writes a feed's records is named after the feed.
COLLECTOR_JOB_PREFIX = "collect_"


def get_run_outcomes(logs: DataFrame) -> DataFrame:
    """Return each log's `errors` and `warnings` counts and its `malformed` and `failed` (malformed or has errors) flags."""
    is_malformed = isnull("counts")
    return with_columns_computed_once(
        logs, counts=count_errors_and_warnings(col("xml"))
    ).select(
        "path",
        "job_id",
        "modified_at",
        is_malformed.alias("malformed"),
        *(
            coalesce(f"counts.{name}", lit(0)).alias(name)
            for name in ("errors", "warnings")
        ),
        (is_malformed | (col("counts.errors") > 0)).alias("failed"),
    )


def compute_daily_reliability(logs: DataFrame) -> DataFrame:
    """Count runs, malformed logs, runs with errors and total errors per job and day, and compute the success rate."""
    return (
        get_run_outcomes(logs)
        .groupBy("job_id", col("modified_at").cast("date").alias("run_date"))
        .agg(
            count("*").alias("run_count"),
            count_if("malformed").alias("malformed_runs"),
            count_if(col("errors") > 0).alias("failed_runs"),
            F.sum("errors").alias("error_count"),
            (count_if(~col("failed")) / count("*")).alias("success_rate"),
        )
    )


def compute_run_cadence(logs: DataFrame, now: datetime) -> DataFrame:
    """Return the usual run interval, skipped runs and overdue flag for each job with at least two distinct log times.

    A single age threshold cannot suit both five-minute and hourly jobs. The usual interval is the mode of the intervals
    rounded to minutes, with ties going to the shortest. A job is overdue after more than twice that without a log.
    """
    run_times = (
        logs.filter(col("modified_at") <= timestamp_literal(now))
        .select("job_id", "modified_at")
        .distinct()
    )
    interval_seconds = seconds_between(col("previous.modified_at"), col("modified_at"))
    minutes = col("minutes")
    usual_minutes = col("usual_minutes")
    # A job's intervals sum to its lifetime, so their cardinality stays low regardless of the number of runs.
    interval_counts = (
        with_previous_row(run_times, ["job_id"], "modified_at")
        .dropna(subset="previous")
        .groupBy(
            "job_id",
            greatest(floor((interval_seconds + 30) / 60), lit(1)).alias("minutes"),
        )
        .agg(count("*").alias("times"), F.max("modified_at").alias("ended_at"))
    )
    modal_interval = first(minutes).over(
        Window.partitionBy("job_id").orderBy(desc("times"), minutes)
    )
    skipped_runs = greatest(floor(minutes / usual_minutes + 0.5) - 1, lit(0))
    return (
        interval_counts.withColumn("usual_minutes", modal_interval)
        .groupBy("job_id", usual_minutes)
        .agg(
            (F.sum("times") + 1).alias("run_count"),
            F.sum(col("times") * skipped_runs).alias("skipped_runs"),
            F.max(minutes).alias("longest_pause_minutes"),
            F.max("ended_at").alias("last_run_at"),
        )
        .withColumn(
            "overdue",
            seconds_between(col("last_run_at"), timestamp_literal(now))
            > 2 * 60 * usual_minutes,
        )
    )


def _merge_streaks(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments within each job and range bucket, up to and including the next recovery."""
    window = Window.partitionBy("job_id", "stretch").orderBy("first")
    streak_id = count("recovered_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("streak", streak_id)
        .groupBy("job_id", "stretch", "streak")
        .agg(
            F.min("first").alias("first"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("run_count").alias("run_count"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def find_failure_episodes(logs: DataFrame) -> DataFrame:
    """Return each job's episodes of consecutive failed runs, with the time to recovery.

    A streak is zero or more failed runs and the successful run that ends them. Streaks are first built within each
    bucket from `with_range_buckets`. Only a bucket's first and last streaks can cross its boundaries, so only those are
    then sorted across the job. This avoids sorting a high-volume job in one task, even if its logs share one timestamp.
    """
    modified_at = col("modified_at")
    is_failed = col("failed")
    sort_keys = ["job_id", "modified_at", "path"]
    run_segments = with_range_buckets(
        materialize(get_run_outcomes(logs).select(*sort_keys, is_failed)),
        sort_keys,
        "stretch",
    ).select(
        "job_id",
        "stretch",
        struct(modified_at, "path").alias("first"),
        when(is_failed, modified_at).alias("last_failed_at"),
        is_failed.cast("bigint").alias("run_count"),
        when(~is_failed, modified_at).alias("recovered_at"),
    )
    is_interior = (col("streak") > 0) & isnotnull("recovered_at")
    bucket_streaks = _merge_streaks(run_segments).filter(
        ~is_interior | (col("run_count") > 0)
    )
    streaks = _merge_streaks(
        bucket_streaks.withColumn("stretch", when(is_interior, col("stretch")))
    )
    return streaks.filter(col("run_count") > 0).select(
        "job_id",
        col("first.path").alias("first_path"),
        col("first.modified_at").alias("started_at"),
        "last_failed_at",
        "run_count",
        "recovered_at",
        seconds_between(col("first.modified_at"), col("recovered_at")).alias(
            "recovery_s"
        ),
    )


def to_error_signature(text: Column) -> Column:
    """Mask numbers with # and normalize whitespace, so that repeats of an error share a signature."""
    masked = regexp_replace(coalesce(text, lit("")), "[0-9]+", "#")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))


def error_signatures(logs: DataFrame) -> DataFrame:
    """Return each signature's error, log and job counts, and when it was first and last seen."""
    errors = extract_log_messages(logs, ERROR).filter(~col("malformed"))
    per_log = errors.groupBy(
        to_error_signature(col("message_text")).alias("signature"),
        "job_id",
        "path",
        "modified_at",
    )
    return (
        per_log.count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("error_count"),
            count("*").alias("log_count"),
            count_distinct("job_id").alias("job_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def explain_missing_hours(
    missing_hours: DataFrame, logs: DataFrame, hours: HourRange
) -> DataFrame:
    """Assign a cause to each missing hour in the range, based on the feed's collector job logs for that hour."""
    modified_at = col("modified_at")
    in_range = (modified_at >= hour_start(lit(hours.first))) & (
        modified_at < hour_start(lit(hours.last + 1))
    )
    hourly_outcomes = (
        get_run_outcomes(
            logs.filter(col("job_id").startswith(COLLECTOR_JOB_PREFIX) & in_range)
        )
        .groupBy("job_id", timestamp_to_epoch_hour(modified_at).alias("hour"))
        .agg(
            count("*").alias("logs"),
            F.sum("errors").alias("errors"),
            bool_or("malformed").alias("malformed"),
        )
    )
    cause = (
        when(isnull("logs"), "no_log")
        .when(col("errors") > 0, "job_error")
        .when(col("malformed"), "malformed_log")
        .otherwise("job_ok")
    )
    return (
        missing_hours.withColumn("job_id", concat(lit(COLLECTOR_JOB_PREFIX), "feed"))
        .join(hourly_outcomes, ["job_id", "hour"], "left")
        .select(
            *FEED,
            hour_start(col("hour")).alias("hour_start"),
            coalesce("logs", lit(0)).alias("log_count"),
            cause.alias("cause"),
        )
    )
