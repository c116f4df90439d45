"""Group findings from all audits into incidents, so that each fault raises a single alert.

Each finding is assigned a probable cause, an affected subject and an hour range. Findings with the same cause
and subject belong to one incident if their ranges overlap or are separated by a short gap. The causes are:

    site_outage        hours missing from most of a region's provisioned feeds; regions are named <site>_<kind>
    feed_outage        a feed's other missing hours, missing and undelivered files, and collector job failures
    bad_records        a feed's malformed lines and records without metadata
    absent_process     a delivery process without a directory
    job_fault          jobs whose first errors are identical once numbers are masked
    job_not_running    a job whose log is missing, stale or malformed
    bad_configuration  errors in the provider list or in job files
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from meterworks.functions.times import (
    timestamp_to_epoch_hour,
    to_epoch_hour,
    parse_start_hour,
    hour_start,
    timestamp_literal,
)
from meterworks.operators.coverage import extract_region
from meterworks.operators.findings import (
    JOB_AUDIT,
    JOB_ERROR,
    MISSING_DIRECTORY,
    MISSING_HOUR,
    USAGE_AUDIT,
)
from meterworks.operators.job_history import COLLECTOR_JOB_PREFIX, to_error_signature
from meterworks.operators.job_logs import ERROR_REPORT
from meterworks.operators.joins import lookup_join, without_keys
from meterworks.operators.records import FEED

_TOPIC_KEY = ["cause", "subject"]
_SPAN_KEY = [*_TOPIC_KEY, "first", "last"]

# Incident state persisted between runs. An incident is `ongoing` if it has findings attributed to the run's own hour.
REGISTER_SCHEMA = """
    incident_id string, raised_by string, cause string, subject string, first int, last int, ongoing boolean"""


def _with_hour_bounds(findings: DataFrame, now: datetime) -> DataFrame:
    """Add `first` and `last` from the finding's hour, falling back to its whole day and then to the run hour."""
    day = col("file_date")
    hour = parse_start_hour(col("start_time"))
    run_hour = timestamp_to_epoch_hour(timestamp_literal(now))
    return findings.withColumns(
        {
            name: coalesce(to_epoch_hour(day, coalesce(hour, lit(default))), run_hour)
            for name, default in (("first", 0), ("last", 23))
        }
    )


def _find_region_outage_hours(findings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return missing feed hours shared by most of the region's feeds. Unprovisioned feeds are not counted."""
    unprovisioned = findings.filter(
        (col("audit") == USAGE_AUDIT) & (col("kind") == MISSING_DIRECTORY)
    )
    provisioned = without_keys(feeds, unprovisioned.select(*FEED).distinct(), FEED)
    provisioned = provisioned.withColumn("region", extract_region(col("feed")))
    missing_hours = (
        findings.filter(col("kind") == MISSING_HOUR)
        .select("kind", *FEED, "first")
        .join(provisioned, FEED)
    )
    feed_counts = provisioned.groupBy("region").agg(count("*").alias("feeds"))
    outages = lookup_join(
        missing_hours.groupBy("region", "first").count(), feed_counts, ["region"]
    ).filter((col("count") > 1) & (2 * col("count") > col("feeds")))
    return lookup_join(
        missing_hours, outages.select("region", "first"), ["region", "first"]
    )


def _get_first_errors(findings: DataFrame) -> DataFrame:
    error_text = regexp_replace("message", "(?s)^" + ERROR_REPORT % (".*?", ""), "")
    errors = findings.filter(col("kind") == JOB_ERROR)
    return errors.groupBy("job_id").agg(
        min_by(to_error_signature(error_text), "position").alias("first_error")
    )


def _derive_topic() -> Column:
    def make_topic(cause: str, subject: Column) -> Column:
        return struct(lit(cause).alias("cause"), subject.alias("subject"))

    job_id, feed = col("job_id"), col("feed")
    collector_feed = substring(job_id, len(COLLECTOR_JOB_PREFIX) + 1, length(job_id))
    return (
        when(
            job_id.startswith(COLLECTOR_JOB_PREFIX),
            make_topic("feed_outage", collector_feed),
        )
        .when(isnotnull("first_error"), make_topic("job_fault", col("first_error")))
        .when(job_id.isNotNull(), make_topic("job_not_running", job_id))
        .when(
            col("audit") == JOB_AUDIT, make_topic("bad_configuration", lit("job files"))
        )
        .when(
            isnull("file_date"), make_topic("bad_configuration", lit("provider list"))
        )
        .when(feed.isNull(), make_topic("absent_process", col("process")))
        .when(isnotnull("line_no"), make_topic("bad_records", feed))
        .when(
            isnotnull("region"),
            make_topic("site_outage", substring_index("region", "_", 1)),
        )
        .otherwise(make_topic("feed_outage", feed))
    )


def attribute_findings(
    findings: DataFrame, feeds: DataFrame, now: datetime
) -> DataFrame:
    """Add `cause`, `subject` and the `first` and `last` hour. The findings must have an `audit` column."""
    with_bounds = _with_hour_bounds(findings, now)
    enriched = lookup_join(
        with_bounds,
        _find_region_outage_hours(with_bounds, feeds),
        ["kind", *FEED, "first"],
        "left",
    )
    enriched = lookup_join(enriched, _get_first_errors(findings), ["job_id"], "left")
    return enriched.withColumn("topic", _derive_topic()).select(
        *with_bounds.columns, "topic.*"
    )


def assign_incidents(findings: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Add `incident_id` to attributed findings. A gap longer than `max_gap_hours` starts a new incident.

    The window sorts only each subject's distinct spans, whose number is bounded by the date range. The id is a hash
    of the cause, subject and first hour; `continue_incidents` replaces it if an earlier run already assigned one.
    """
    window = Window.partitionBy(*_TOPIC_KEY).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_incident = previous_max_end.isNull() | (
        col("first") > previous_max_end + 1 + max_gap_hours
    )
    spans = (
        findings.select(*_SPAN_KEY)
        .distinct()
        .withColumn("opened", when(starts_incident, col("first")))
        .select(
            *_SPAN_KEY,
            md5(concat_ws("/", *_TOPIC_KEY, F.max("opened").over(window))).alias(
                "incident_id"
            ),
        )
    )
    return lookup_join(findings, spans, _SPAN_KEY)


def build_register_entries(incident_findings: DataFrame) -> DataFrame:
    """Return one `REGISTER_SCHEMA` row per incident."""
    return incident_findings.groupBy("incident_id", "raised_by", *_TOPIC_KEY).agg(
        F.min("first").cast("int").alias("first"),
        F.max("last").cast("int").alias("last"),
        bool_or(isnull("file_date")).alias("ongoing"),
    )


def continue_incidents(
    incident_findings: DataFrame, register: DataFrame, run_id: str
) -> DataFrame:
    """Carry over ids from the previous run's `register` and add `raised_by`, the run that first detected the incident.

    An incident matches a registered one if they share a cause and subject and either their hours overlap or both are
    ongoing, regardless of the time between runs. A fault that recurs after a run found it resolved is a new incident.
    """
    current = incident_findings.withColumn("raised_by", lit(run_id))
    register_entry = struct(
        "first", "incident_id", "raised_by", "last", "ongoing"
    ).alias("known")
    overlaps = (col("first") <= col("known.last")) & (col("known.first") <= col("last"))
    matched = (
        lookup_join(
            build_register_entries(current),
            register.select(*_TOPIC_KEY, register_entry),
            _TOPIC_KEY,
        )
        .filter(overlaps | (col("ongoing") & col("known.ongoing")))
        .groupBy("incident_id")
        .agg(F.min("known").alias("known"))
    )
    inherited_columns = {
        name: coalesce(f"known.{name}", name) for name in ("incident_id", "raised_by")
    }
    return (
        lookup_join(current, matched, ["incident_id"], "left")
        .withColumns(inherited_columns)
        .drop("known")
    )


def summarize_incidents(incident_findings: DataFrame) -> DataFrame:
    """Return each incident's hour range, finding count, audits, finding kinds, and affected feed and job counts."""
    per_source = incident_findings.groupBy(
        "incident_id", *_TOPIC_KEY, "feed", "job_id"
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        count("*").alias("findings"),
        collect_set("audit").alias("audits"),
        collect_set("kind").alias("kinds"),
    )

    def merge_sets(column_name: str) -> Column:
        return sort_array(
            array_distinct(flatten(collect_set(sort_array(column_name))))
        ).alias(column_name)

    return per_source.groupBy("incident_id", *_TOPIC_KEY).agg(
        hour_start(F.min("first")).alias("first_hour"),
        hour_start(F.max("last")).alias("last_hour"),
        F.sum("findings").alias("finding_count"),
        merge_sets("audits"),
        merge_sets("kinds"),
        count("feed").alias("feed_count"),
        count("job_id").alias("job_count"),
    )
