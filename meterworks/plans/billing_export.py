"""Month-end billing export, export validation, and report backfills for past months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from meterworks.errors import stage
from meterworks.operators import billing_report
from meterworks.operators.charges import PERIOD_KEY, filter_by_periods
from meterworks.operators.frames import collect_distinct_values, create_single_row_df
from meterworks.periods import Period, parse_day
from meterworks.plans import inputs
from meterworks.sinks.tables import (
    truncate_partitions,
    read_table,
    overwrite_partitions,
    replace_table,
    replace_text,
)
from meterworks.sinks.versioned import VersionedTable
from meterworks.sources import Source

_EXPORT_ORDER = ["account_code", "detail_uid", "load_tracking_uid"]


def build_export_rows(
    source: Source, run_date: date | str, identifier_pattern: str, half_up: bool = False
) -> DataFrame:
    """Build the export for the month before `run_date`: each `line` with its account, detail uid and load uid."""
    period = Period.before(parse_day(run_date))
    with stage("read the billing tables"):
        tables = (
            inputs.load_summary(source, period),
            inputs.load_detail(source),
            inputs.load_identifiers(source),
        )
    with stage("match details to summaries"):
        report = billing_report.build_month_end_report(
            *tables, identifier_pattern, half_up
        )
    return billing_report.with_export_line(report).select(*_EXPORT_ORDER, "line")


def export_month_end(
    source: Source,
    run_date: date | str,
    identifier_pattern: str,
    output: str,
    half_up: bool = False,
) -> DataFrame:
    """Write last month's billing export as text to `<output>/export`, sorted by account across part files.

    The report is written to `<output>/export_rows` first, so a failure while computing it leaves the previous
    export intact. Errors are raised as `StageFailed`, which identifies the failed stage.
    """
    export_df = build_export_rows(source, run_date, identifier_pattern, half_up)
    with stage("compute the report"):
        stored_df = replace_table(export_df, f"{output}/export_rows")
    with stage("write the export"):
        replace_text(stored_df.orderBy(*_EXPORT_ORDER), f"{output}/export")
    return stored_df


def validate_export(export_df: DataFrame, output: str) -> DataFrame:
    """Check the lines of an export, and put those that invoicing could not read in `<output>/export_quarantine`."""
    validated_df = replace_table(
        billing_report.validate_export(export_df), f"{output}/export_validation"
    )
    replace_table(
        validated_df.filter(col("status") != "ok"), f"{output}/export_quarantine"
    )
    return validated_df


def _collect_distinct_periods(df: DataFrame) -> set[Period]:
    return {Period(*values) for values in collect_distinct_values(df, PERIOD_KEY)}


def backfill_reports(
    source: Source,
    output: str,
    run_id: str,
    first: Period | None = None,
    last: Period | None = None,
    periods_per_pass: int = 12,
) -> DataFrame:
    """Backfill the report for all environments for the periods from `first` through `last` (default: all).

    `<output>/report` is partitioned by year and period; partitions outside the range are untouched. Periods are
    processed in batches to share the detail and identifier scans. Progress is recorded per batch under `run_id`:
    reusing an id resumes an interrupted run, while a new id rebuilds the whole range.
    """
    spark, path = source.spark, f"{output}/report"
    progress = VersionedTable(
        spark, f"{output}/report_progress", "run_id string, year int, period int"
    )
    summary = inputs.load_summary(source)

    def read_report() -> DataFrame:
        return read_table(spark, path, billing_report.REPORT_SCHEMA)

    known_periods = _collect_distinct_periods(
        summary.select(*PERIOD_KEY).union(read_report().select(*PERIOD_KEY))
    )
    target_periods = {
        period
        for period in known_periods
        if (first or period) <= period <= (last or period)
    }
    pending_periods = sorted(
        target_periods
        - _collect_distinct_periods(progress.read().filter(col("run_id") == run_id))
    )
    for start in range(0, len(pending_periods), periods_per_pass):
        periods = pending_periods[start : start + periods_per_pass]
        tables = (
            filter_by_periods(summary, periods),
            inputs.load_detail(source),
            inputs.load_identifiers(source),
        )
        report = billing_report.build_month_end_report(*tables)
        partitions = {(period.year, period.month) for period in periods}
        truncate_partitions(
            report,
            path,
            PERIOD_KEY,
            partitions - overwrite_partitions(report, path, PERIOD_KEY),
        )
        progress_entries = array(
            *(struct(lit(run_id), lit(year), lit(month)) for year, month in partitions)
        )
        progress.commit(
            create_single_row_df(spark)
            .select(inline(progress_entries))
            .toDF(*progress.schema.names)
        )
    return read_report()
