"""Build alerts from findings and assign recipients. Sending is left to a mailer that reads the outbox table.

An alert body lists individual findings only when their number is naturally bounded, such as one log's errors or one
feed's days. Audit-level alerts report counts and the location of the findings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    format_string,
    lit,
    printf,
    sort_array,
    struct,
    translate,
    when,
)

from meterworks.functions.export_format import fill_null_text
from meterworks.functions.text import text_array
from meterworks.operators.findings import (
    DELIVERY_AUDIT,
    JOB_AUDIT,
    JOB_ERROR,
    MALFORMED_INPUT,
    MISSING_FILE,
    STALE_LOG,
    USAGE_AUDIT,
)
from meterworks.operators.frames import column_or_null

# The mail group notified of each audit's findings.
MAIL_GROUPS = {
    USAGE_AUDIT: "MCS_checker",
    DELIVERY_AUDIT: "CSR_checker",
    JOB_AUDIT: "Job_failures",
}

# Recipients' mail filters depend on this exact wording.
MISSING_FILE_LINE = "File not found: %s"
MISSING_DIRECTORY_LINE = "The path %s does not exist."
JOB_FAILED_SUBJECT = "The %s job failed in the server %s at %s"
JOB_ERROR_SEPARATOR = "\n\r"

_TOPIC_COLUMNS = ("kind", "process", "feed", "job_id")


def _to_alerts(df: DataFrame, subject: Column, body: Column) -> DataFrame:
    """Project to the common alert schema. Topic columns identify what an alert is about and are null if inapplicable."""
    topic_columns = [column_or_null(df, name, "string") for name in _TOPIC_COLUMNS]
    return df.select(
        *topic_columns, "finding_count", subject.alias("subject"), body.alias("body")
    )


def _concat_ordered(text: Column, order_by: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("text"))))["text"],
        separator,
    )


def build_audit_digest(findings: DataFrame, subject: str, location: str) -> DataFrame:
    """Build one audit-level alert with finding counts by kind. The result is empty if there are no findings."""
    count_line = format_string("%s: %d", "kind", "count")
    counts = (
        findings.groupBy("kind")
        .count()
        .agg(
            F.sum("count").alias("finding_count"),
            _concat_ordered(count_line, "kind", "\n").alias("tallies"),
        )
        .filter(col("finding_count") > 0)
    )
    return _to_alerts(
        counts,
        lit(subject),
        concat("tallies", lit(f"\n\nAll findings are stored in {location}")),
    )


def build_feed_delivery_digests(findings: DataFrame) -> DataFrame:
    """Build one alert per feed with missing files and one per missing process, with a line for each day."""
    line = printf(
        when(col("kind") == MISSING_FILE, MISSING_FILE_LINE).otherwise(
            MISSING_DIRECTORY_LINE
        ),
        "path",
    )
    per_feed = findings.groupBy("kind", "process", "feed").agg(
        count("*").alias("finding_count"),
        _concat_ordered(line, "file_date", "\n").alias("lines"),
    )
    subject = concat(
        lit("Daily files are missing from "), concat_ws("/", "process", "feed")
    )
    return _to_alerts(per_feed, subject, col("lines"))


def build_job_alerts(findings: DataFrame, server: str, now: datetime) -> DataFrame:
    """Build one alert per failed job, listing its errors in order, and one per stale log or malformed document."""
    kind = col("kind")
    errors = _concat_ordered(col("message"), "position", JOB_ERROR_SEPARATOR)
    grouped_findings = (
        findings.filter(kind.isin(JOB_ERROR, STALE_LOG, MALFORMED_INPUT))
        .groupBy("kind", "job_id", "job_name", "path")
        .agg(count("*").alias("finding_count"), errors.alias("errors"))
    )
    server_and_time = lit(server), lit(f"{now:%H:%M:%S}")
    subject = (
        when(
            kind == JOB_ERROR,
            format_string(
                JOB_FAILED_SUBJECT, fill_null_text(col("job_name")), *server_and_time
            ),
        )
        .when(
            kind == STALE_LOG,
            format_string(
                "%s is silent in the server %s at %s", "job_id", *server_and_time
            ),
        )
        .otherwise(
            format_string("Unreadable XML in the server %s at %s", *server_and_time)
        )
    )
    body = (
        when(kind == JOB_ERROR, col("errors"))
        .when(
            kind == STALE_LOG,
            format_string(
                "Its newest log is %s. Check that it is still being run.", "path"
            ),
        )
        .otherwise(format_string("%s is empty or not well-formed.", "path"))
    )
    return _to_alerts(grouped_findings, subject, body)


def build_incident_alerts(incidents: DataFrame) -> DataFrame:
    """Build one alert per incident, routed to the most upstream audit's `mail_group`: job, usage, then delivery."""
    upstream_first = (JOB_AUDIT, USAGE_AUDIT, DELIVERY_AUDIT)
    group = coalesce(
        *(
            when(array_contains("audits", audit), MAIL_GROUPS[audit])
            for audit in upstream_first
        )
    )
    hours = (col(name).cast("string") for name in ("first_hour", "last_hour"))
    body = format_string(
        "%d findings (%s) from %s to %s",
        "finding_count",
        array_join("kinds", ", "),
        *hours,
    )
    subject = concat_ws(": ", translate("cause", "_", " "), "subject")
    message_columns = subject.alias("subject"), body.alias("body")
    return incidents.select(
        "incident_id", group.alias("mail_group"), "finding_count", *message_columns
    )


def add_recipients(
    alerts: DataFrame, recipients: Sequence[str], sender: str
) -> DataFrame:
    """Return one row per alert and recipient. If there are no recipients, keep each alert with a null recipient."""
    return alerts.select(
        explode_outer(text_array(recipients)).alias("recipient"),
        lit(sender).alias("sender"),
        "*",
    )


def build_audit_status(
    findings: DataFrame, audit: str, recipients: Sequence[str]
) -> DataFrame:
    """Summarize an audit's findings and the recipients to notify in exactly one row, even if there are no findings."""
    failed = count("*") > 0
    return findings.agg(
        lit(audit).alias("audit"),
        count("*").alias("finding_count"),
        sort_array(collect_set("kind")).alias("kinds"),
        failed.alias("failed"),
        when(failed, text_array(recipients))
        .otherwise(text_array([]))
        .alias("recipients"),
    )
