"""Run the month-end close as a sequence of stages that can be resumed after a failure."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from meterworks.errors import stage
from meterworks.installation import Installation
from meterworks.periods import ALL_DAY, PREVIOUS_MONTH, Period, parse_day
from meterworks.plans.audits import AuditRun, run_delivery_audit, run_usage_audit
from meterworks.plans.billing_export import export_month_end
from meterworks.plans.collection import collect_daily_files
from meterworks.sinks.versioned import VersionedTable
from meterworks.sources import Source

_AUDIT_STAGES = ("delivery_audit", "usage_audit")
_STAGE_RECORD_SCHEMA = "stage string, stage_no int, row_count bigint, status string"


def close_month(
    source: Source,
    run_date: date | str,
    identifier_pattern: str,
    output: str,
    server: str = "localhost",
    installation: Installation = Installation(),
) -> DataFrame:
    """Collect, audit and export the month before `run_date` into `<output>/<yyyy-MM>`; return one row per stage.

    Each stage is recorded with its output row count on completion. A restart resumes at the first incomplete stage,
    which is safe because each stage replaces its own output. Audit findings do not block later stages.
    """
    today = parse_day(run_date)
    period = Period.before(today)
    folder = f"{output}/{period}"
    run = AuditRun(
        folder, f"close-{period}", datetime.combine(today, time()), server, installation
    )
    processes = installation.delivery_processes
    stages = {
        "collect": lambda: collect_daily_files(
            source.read("upload_files"), period.days, folder, processes
        ),
        "delivery_audit": lambda: run_delivery_audit(
            source, run, PREVIOUS_MONTH
        ).findings,
        "usage_audit": lambda: run_usage_audit(
            source, run, period.days, ALL_DAY
        ).findings,
        "export": lambda: export_month_end(source, today, identifier_pattern, folder),
    }
    progress = VersionedTable(source.spark, f"{folder}/stages", _STAGE_RECORD_SCHEMA)
    completed_stages = progress.versions()
    for stage_no, (name, run_stage) in enumerate(stages.items(), start=1):
        if stage_no in completed_stages:
            continue
        with stage(name):
            status = when(
                (count("*") > 0) & lit(name in _AUDIT_STAGES), "findings"
            ).otherwise("ok")
            outcome = run_stage().agg(
                count("*").alias("row_count"), status.alias("status")
            )
            progress.commit(
                outcome.withColumns({"stage": lit(name), "stage_no": lit(stage_no)}),
                stage_no,
            )
    return progress.read()
