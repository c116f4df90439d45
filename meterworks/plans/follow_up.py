"""Track findings across runs: finding history, missing file lifecycle, and incidents."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, trunc, when

from meterworks.functions.times import explode_days, timestamp_literal, in_date_range
from meterworks.installation import Installation
from meterworks.operators import alerts, incidents
from meterworks.operators.deliveries import filter_collectable_deliveries
from meterworks.operators.findings import DELIVERY_AUDIT, JOB_AUDIT, USAGE_AUDIT
from meterworks.operators.frames import union_all
from meterworks.operators.records import FEED, FEED_DAY_KEY
from meterworks.periods import ONE_DAY, DayRange
from meterworks.plans import inputs
from meterworks.plans.audits import (
    AuditRun,
    compute_delivery_findings,
    compute_job_findings,
    get_open_delivery_days,
    compute_usage_findings,
)
from meterworks.session import materialize
from meterworks.sinks.tables import replace_table
from meterworks.sinks.versioned import AppendTable, MergeTable, VersionedTable
from meterworks.sources import Source


class UsageFindingHistory:
    """Append-only history of distinct usage findings, each with the run that first reported it."""

    KEY = ["kind", "process", "feed", "file_date", "start_time", "line_no"]
    SCHEMA = """
        kind string, process string, feed string, file_date date, start_time string, line_no bigint, first_run int,
        file_month date"""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        installation: Installation = Installation(),
    ):
        self._table = AppendTable(
            spark, f"{output}/findings_history", self.SCHEMA, ["file_month"]
        )
        self._installation = installation

    def read(self) -> DataFrame:
        return self._table.read().drop("file_month")

    def record_audit(self, source: Source, days: DayRange, run: int) -> None:
        """Audit all hours of `days` and insert the findings not already in the history."""
        extra_cols = {"first_run": lit(run), "file_month": trunc("file_date", "month")}
        findings = compute_usage_findings(source, self._installation, days).withColumns(
            extra_cols
        )
        month_range = DayRange(days.first.replace(day=1), days.last)
        self._table.append_missing(
            findings,
            self.KEY,
            isnull("file_month") | in_date_range(col("file_month"), month_range),
        )


class MissingFileTracker:
    """Track one finding per missing daily file: opened when detected, updated while missing, resolved on delivery."""

    SCHEMA = """
        process string, feed string, file_date date, first_seen timestamp_ntz, last_seen timestamp_ntz,
        runs_missing int, resolved_at timestamp_ntz, file_month date"""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        installation: Installation = Installation(),
    ):
        self._table = MergeTable(
            spark, f"{output}/missing_files", self.SCHEMA, ["file_month"]
        )
        self._processes = installation.delivery_processes

    def read(self) -> DataFrame:
        return self._table.read().drop("file_month")

    def record_audit(self, source: Source, first_day: date, run_at: datetime) -> None:
        """Check every feed from `first_day` through the day before `run_at`, using deliveries as of `run_at`.

        A finding is updated only if `run_at` is after its `last_seen`, so reruns are idempotent.
        """
        days = DayRange(first_day, run_at.date() - ONE_DAY)
        run_ts = timestamp_literal(run_at)
        uploads = source.read("upload_files").filter(
            col("process").isin(*self._processes)
        )
        delivered_df = (
            filter_collectable_deliveries(
                uploads.filter(col("delivered_at") <= run_ts), self._processes
            )
            .select(*FEED_DAY_KEY)
            .distinct()
        )
        expected_df = (
            uploads.select(*FEED).distinct().withColumn("file_date", explode_days(days))
        )
        missing_df = expected_df.join(
            delivered_df, FEED_DAY_KEY, "left_anti"
        ).withColumn("missing_at", run_ts)

        existing_df = self._table.read().filter(in_date_range(col("file_date"), days))
        needs_update = isnull("resolved_at") & (col("last_seen") < run_ts)
        updates_df = existing_df.join(missing_df, FEED_DAY_KEY, "full").filter(
            isnull("first_seen") | needs_update
        )
        self._table.upsert(
            updates_df.select(
                *FEED_DAY_KEY,
                coalesce("first_seen", "missing_at").alias("first_seen"),
                coalesce("missing_at", "last_seen").alias("last_seen"),
                (
                    coalesce("runs_missing", lit(0))
                    + isnotnull("missing_at").cast("int")
                ).alias("runs_missing"),
                when(isnull("missing_at"), run_ts).alias("resolved_at"),
                trunc("file_date", "month").alias("file_month"),
            ),
            FEED_DAY_KEY,
        )


def _compute_current_findings(source: Source, run: AuditRun) -> DataFrame:
    """Return the findings of all three audits from the start of last month up to `run.now`, tagged by `audit`."""
    open_days = get_open_delivery_days(run.now)
    today = run.now.date()
    usage_findings = compute_usage_findings(
        source, run.installation, DayRange(open_days.first, today)
    )
    is_future = (col("file_date") == lit(today)) & (
        col("start_time") > f"{run.now:%H:%M:%S}"
    )
    findings_by_audit = {
        USAGE_AUDIT: usage_findings.filter(~is_future.eqNullSafe(True)),
        DELIVERY_AUDIT: compute_delivery_findings(source, run.installation, open_days),
        JOB_AUDIT: compute_job_findings(source, run),
    }
    return union_all(
        findings.withColumn("audit", lit(audit))
        for audit, findings in findings_by_audit.items()
    )


def group_incidents(source: Source, run: AuditRun) -> DataFrame:
    """Write and return the run's `incidents`, and alert on those not raised by an earlier run.

    `incident_findings` holds every finding with its incident, `incident_alerts` one alert per new incident, and
    `outbox` those alerts per recipient. `incident_register` tracks incident state across runs. It is committed last,
    so alerting is at-least-once: an interrupted run may duplicate an alert but cannot lose one.
    """
    mail_groups = inputs.load_mail_groups_or_empty(source)
    register = VersionedTable(
        source.spark, f"{run.output}/incident_register", incidents.REGISTER_SCHEMA
    )
    findings = materialize(_compute_current_findings(source, run))
    attributed_df = materialize(
        incidents.attribute_findings(findings, inputs.load_feeds(source), run.now)
    )
    previous_entries = register.read_versions(register.versions()[-1:])
    linked_df = incidents.continue_incidents(
        materialize(incidents.assign_incidents(attributed_df)),
        previous_entries,
        run.run_id,
    )
    incident_findings = replace_table(linked_df, run.folder("incident_findings"))
    current_incidents = replace_table(
        incidents.summarize_incidents(incident_findings), run.folder("incidents")
    )

    entries = incidents.build_register_entries(incident_findings)
    new_incidents = current_incidents.join(
        entries.filter(col("raised_by") == run.run_id), "incident_id", "left_semi"
    )
    messages = replace_table(
        alerts.build_incident_alerts(new_incidents), run.folder("incident_alerts")
    )
    outbox_dfs = (
        alerts.add_recipients(
            messages.filter(col("mail_group") == group),
            mail_groups.recipients(group),
            run.sender,
        )
        for group in alerts.MAIL_GROUPS.values()
    )
    replace_table(union_all(outbox_dfs), run.folder("outbox", "incidents"))
    register.commit(entries)
    return current_incidents
