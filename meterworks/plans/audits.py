"""Jobs that run the usage, delivery and job audits and persist their findings and alerts.

All runs share three tables under one output folder: `findings`, `alerts` (messages per mail group) and `outbox`
(messages per recipient). Each is partitioned by run id and audit, so a rerun overwrites only its own rows.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterworks.errors import InvalidArgument, MissingInput
from meterworks.installation import Installation
from meterworks.operators import alerts
from meterworks.operators.deliveries import audit_deliveries
from meterworks.operators.findings import (
    DELIVERY_AUDIT,
    JOB_AUDIT,
    JOB_ERROR,
    USAGE_AUDIT,
    format_report_lines,
)
from meterworks.operators.frames import create_single_column_df, union_all
from meterworks.operators.job_logs import (
    MAX_LOG_AGE,
    get_active_jobs,
    audit_latest_logs,
    parse_job_files,
    triage_jobs,
)
from meterworks.operators.usage_audit import audit_usage
from meterworks.periods import (
    ALL_DAY,
    CURRENT_HOUR,
    ONE_DAY,
    DayRange,
    Period,
    get_expected_hours,
    resolve_requested_days,
)
from meterworks.plans import inputs
from meterworks.session import run_concurrently
from meterworks.sinks.tables import replace_table, replace_text
from meterworks.sources import Source
from meterworks.sources.configuration import MailGroups
from meterworks.sources.schemas import COLLECTOR_TREE, LOG_TREE, UPLOAD_TREE

# Audit exit codes.
CLEAN, FINDINGS, BAD_ARGUMENT = 0, 1, 2


@dataclass(frozen=True)
class AuditRun:
    """Context for a run of one or more audits: output folder, run id, UTC run time, server and installation."""

    output: str
    run_id: str
    now: datetime
    server: str = "localhost"
    installation: Installation = Installation()

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.run_id):
            raise InvalidArgument(
                f"a run id may hold only letters, digits, '_', '.' and '-', unlike {self.run_id!r}"
            )

    @property
    def sender(self) -> str:
        return f"meterworks@{self.server}"

    def folder(self, table: str, audit: str | None = None) -> str:
        """Return the table's partition path for this run, optionally narrowed to one audit."""
        return f"{self.output}/{table}/run_id={self.run_id}" + (
            f"/audit={audit}" if audit else ""
        )

    def store_findings(self, audit: str, findings: DataFrame) -> DataFrame:
        return replace_table(findings, self.folder("findings", audit))

    def store_alerts(self, audit: str, messages: DataFrame) -> DataFrame:
        routing = {
            "mail_group": alerts.MAIL_GROUPS[audit],
            "findings_location": self.folder("findings", audit),
        }
        routed_df = messages.withColumns(
            {name: lit(value) for name, value in routing.items()}
        )
        return replace_table(routed_df, self.folder("alerts", audit))

    def post(
        self, audit: str, messages: DataFrame, mail_groups: MailGroups
    ) -> DataFrame:
        """Write the audit's messages to the outbox, addressed to its mail group."""
        outbox_df = alerts.add_recipients(
            messages, mail_groups.recipients(alerts.MAIL_GROUPS[audit]), self.sender
        )
        return replace_table(outbox_df, self.folder("outbox", audit))


@dataclass(frozen=True)
class AuditResult:
    """The findings and alerts written by an audit."""

    audit: str
    findings: DataFrame
    alerts: DataFrame

    @property
    def status(self) -> int:
        return CLEAN if self.findings.isEmpty() else FINDINGS


def _store_with_digest(
    run: AuditRun, audit: str, findings: DataFrame, subject: str
) -> AuditResult:
    stored_df = run.store_findings(audit, findings)
    digest = alerts.build_audit_digest(
        stored_df,
        f"{subject} in the server {run.server}",
        run.folder("findings", audit),
    )
    return AuditResult(audit, stored_df, run.store_alerts(audit, digest))


def compute_usage_findings(
    source: Source, installation: Installation, days: DayRange, hours: range = range(24)
) -> DataFrame:
    """Return the usage audit findings for a source without writing them."""
    listing = source.read_listing(COLLECTOR_TREE)
    lines = inputs.usage_lines(source, days)
    return audit_usage(
        inputs.load_providers(source),
        listing,
        lines,
        days,
        hours,
        installation.required_metadata,
    )


def run_usage_audit(
    source: Source,
    run: AuditRun,
    days: DayRange | None = None,
    mode: str = CURRENT_HOUR,
) -> AuditResult:
    """Audit the usage files for `days` (default: today), checking the hours selected by `mode`."""
    days = days or DayRange.of(run.now)
    hours = get_expected_hours(mode, run.now)
    findings = compute_usage_findings(source, run.installation, days, hours)
    return _store_with_digest(
        run, USAGE_AUDIT, findings, f"Usage of {days} is missing or faulty"
    )


def get_open_delivery_days(now: datetime) -> DayRange:
    """Return the days whose files are due but not yet finalized: the start of last month through yesterday."""
    return DayRange(Period.before(now.date()).days.first, now.date() - ONE_DAY)


def compute_delivery_findings(
    source: Source, installation: Installation, days: DayRange
) -> DataFrame:
    """Return the delivery audit findings for a source without writing them."""
    return audit_deliveries(
        source.read_listing(UPLOAD_TREE), days, installation.delivery_processes
    )


def _audit_delivery_days(source: Source, run: AuditRun, days: DayRange) -> AuditResult:
    findings = compute_delivery_findings(source, run.installation, days)
    return _store_with_digest(
        run, DELIVERY_AUDIT, findings, f"Daily files of {days} are missing"
    )


def run_delivery_audit(
    source: Source,
    run: AuditRun,
    month: str,
    year: int | None = None,
    day: int | None = None,
) -> AuditResult:
    """Audit the deliveries for a day or a month; `month` is 01 to 12, PREMON or CURMON.

    An invalid date raises `InvalidArgument` before any data is read; the corresponding exit code is `BAD_ARGUMENT`.
    """
    return _audit_delivery_days(
        source, run, resolve_requested_days(run.now.date(), month, year, day)
    )


def _select_job_files(source: Source, paths: Sequence[str] | None) -> DataFrame:
    job_files = source.read("job_files")
    if paths is None:
        return job_files
    selected_df = job_files.filter(col("path").isin(list(paths)))
    missing_file = (
        create_single_column_df(source.spark, "path", paths)
        .join(selected_df, "path", "left_anti")
        .first()
    )
    if missing_file:
        raise MissingInput(f"the job file {missing_file.path} does not exist")
    return selected_df


def compute_job_findings(
    source: Source,
    run: AuditRun,
    job_files: Sequence[str] | None = None,
    max_age: timedelta = MAX_LOG_AGE,
) -> DataFrame:
    """Return the job triage findings for a source without writing them."""
    documents = parse_job_files(
        _select_job_files(source, job_files), run.installation.job_namespace
    )
    return triage_jobs(
        documents,
        source.read("job_logs"),
        source.read_listing(LOG_TREE),
        run.now,
        max_age,
    )


def run_job_triage(
    source: Source,
    run: AuditRun,
    job_files: Sequence[str] | None = None,
    max_age: timedelta = MAX_LOG_AGE,
) -> AuditResult:
    """Check the latest log of every active job in `job_files` (default: all job files)."""
    stored_df = run.store_findings(
        JOB_AUDIT, compute_job_findings(source, run, job_files, max_age)
    )
    return AuditResult(
        JOB_AUDIT,
        stored_df,
        run.store_alerts(
            JOB_AUDIT, alerts.build_job_alerts(stored_df, run.server, run.now)
        ),
    )


def run_all_audits(source: Source, run: AuditRun) -> DataFrame:
    """Audit last month's usage, the open delivery days and the jobs, post alerts, and return each audit's status.

    The audits run concurrently. A failure in one does not prevent the others from writing their results.
    """
    mail_groups = inputs.load_mail_groups(source)

    def run_and_post(audit_fn, *args) -> DataFrame:
        result = audit_fn(source, run, *args)
        run.post(result.audit, result.alerts, mail_groups)
        return alerts.build_audit_status(
            result.findings,
            result.audit,
            mail_groups.recipients(alerts.MAIL_GROUPS[result.audit]),
        )

    statuses = run_concurrently(
        source.spark,
        partial(
            run_and_post, run_usage_audit, Period.before(run.now.date()).days, ALL_DAY
        ),
        partial(run_and_post, _audit_delivery_days, get_open_delivery_days(run.now)),
        partial(run_and_post, run_job_triage),
    )
    return union_all(statuses)


def report_installation(source: Source, run: AuditRun) -> DataFrame:
    """Audit last month's usage, the open delivery days and the jobs, and return all findings tagged by `audit`.

    Each audit writes its findings and a text report under `reports` with each finding's path and evidence. If there
    are any findings, it also writes one alert pointing to that report.
    """

    def write_report(audit: str, findings: DataFrame) -> DataFrame:
        stored_df = run.store_findings(audit, findings)
        report_path = run.folder("reports", audit)
        replace_text(format_report_lines(stored_df), report_path)
        subject = f"The {audit} audit has findings in the server {run.server}"
        run.store_alerts(
            audit, alerts.build_audit_digest(stored_df, subject, report_path)
        )
        return stored_df.select(lit(audit).alias("audit"), "*")

    findings_by_audit = {
        USAGE_AUDIT: compute_usage_findings(
            source, run.installation, Period.before(run.now.date()).days
        ),
        DELIVERY_AUDIT: compute_delivery_findings(
            source, run.installation, get_open_delivery_days(run.now)
        ),
        JOB_AUDIT: compute_job_findings(source, run),
    }
    return union_all(
        run_concurrently(
            source.spark,
            *(partial(write_report, *item) for item in findings_by_audit.items()),
        )
    )


def post_job_failures(
    source: Source, run: AuditRun, max_age: timedelta = MAX_LOG_AGE
) -> DataFrame:
    """Write one outbox message per failing job, listing all errors in its latest log."""
    mail_groups = inputs.load_mail_groups(source)
    jobs = get_active_jobs(
        inputs.load_job_documents(source, run.installation.job_namespace)
    )
    findings = audit_latest_logs(jobs, source.read("job_logs"), run.now, max_age)
    errors = findings.filter(col("kind") == JOB_ERROR)
    return run.post(
        JOB_AUDIT, alerts.build_job_alerts(errors, run.server, run.now), mail_groups
    )


def post_delivery_digests(source: Source, run: AuditRun) -> DataFrame:
    """Write one outbox message per feed, listing its missing files for the open delivery days."""
    mail_groups = inputs.load_mail_groups(source)
    findings = compute_delivery_findings(
        source, run.installation, get_open_delivery_days(run.now)
    )
    return run.post(
        DELIVERY_AUDIT, alerts.build_feed_delivery_digests(findings), mail_groups
    )
