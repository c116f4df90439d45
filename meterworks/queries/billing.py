"""Queries over the billing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from meterworks.models.forecast import forecast_charges
from meterworks.operators import (
    billing_checks,
    billing_report,
    charges,
    identifiers,
    revenue,
    servers,
)
from meterworks.plans import (
    billing_export,
    billing_tables,
    inputs,
    learning,
    stored_query,
)
from meterworks.queries import settings
from meterworks.queries.settings import LAST_MONTH, PRODUCTION_SERVER_PATTERN, TODAY
from meterworks.session import make_work_path
from meterworks.sources import TableFolder


def month_end_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write last month's billing export for production servers as text, and return its lines."""
    tables = TableFolder(spark, data_dir)
    return billing_export.export_month_end(
        tables, TODAY, PRODUCTION_SERVER_PATTERN, make_work_path(spark, "export")
    )


def month_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month-end report for every period and environment into a table partitioned by period."""
    return billing_export.backfill_reports(
        TableFolder(spark, data_dir), make_work_path(spark, "backfill"), str(TODAY)
    )


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that invoicing can parse each exported line using its embedded counts."""
    export_df = billing_export.build_export_rows(
        TableFolder(spark, data_dir), TODAY, PRODUCTION_SERVER_PATTERN
    )
    return billing_export.validate_export(
        export_df, make_work_path(spark, "export-validation")
    )


def export_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per exported account and rate, so that each account is invoiced exactly once."""
    tables = TableFolder(spark, data_dir)
    export_df = billing_export.build_export_rows(
        tables, TODAY, PRODUCTION_SERVER_PATTERN
    )
    return billing_report.build_invoice_lines(
        export_df, inputs.load_summary(tables, LAST_MONTH)
    )


def last_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last detail line per period, account and detail uid, which supplies the report's identifiers."""
    tables = TableFolder(spark, data_dir)
    return billing_report.last_detail_lines(
        inputs.load_summary(tables), inputs.load_detail(tables)
    )


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many times each billed account appears in last month's export, or why it is excluded."""
    tables = TableFolder(spark, data_dir)
    billing_dfs = (
        inputs.load_summary(tables, LAST_MONTH),
        inputs.load_detail(tables),
        inputs.load_identifiers(tables),
    )
    return billing_report.export_coverage(*billing_dfs, PRODUCTION_SERVER_PATTERN).drop(
        *charges.PERIOD_KEY
    )


def stored_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export last month's summaries using the stored query that ships with the library."""
    tables = TableFolder(spark, data_dir)
    parameters = {"year": LAST_MONTH.year, "period": LAST_MONTH.month}
    output = make_work_path(spark, "stored-query")
    return stored_query.export_stored_query(
        tables, stored_query.PERIOD_SUMMARIES, parameters, output
    )


def billing_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trimmed copies of the billing tables, and return the control totals used to validate them."""
    return billing_tables.extract_billing_tables(
        TableFolder(spark, data_dir), make_work_path(spark, "extract")
    )


def account_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, amount, mean rate and effective rate per month, account and rate."""
    return charges.rate_totals(inputs.load_summary(TableFolder(spark, data_dir)))


def account_rate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's monthly statement, with its usage date range and packed rate list."""
    return charges.build_account_statements(
        inputs.load_summary(TableFolder(spark, data_dir))
    )


def rate_totals_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate totals incrementally from all loads in three batches, the second of which is retried."""
    summary = inputs.load_summary(TableFolder(spark, data_dir))
    load_uid = col("load_tracking_uid")
    low, high = summary.agg(percentile_approx(load_uid, [1 / 3, 2 / 3], 100)).first()[
        0
    ] or (0, 0)
    in_first_batch = load_uid <= low
    in_second_batch = (load_uid > low) & (load_uid <= high)
    in_third_batch = load_uid > high
    totals = billing_tables.RateTotals(spark, make_work_path(spark, "rate-totals"))
    for batch_filter in (
        in_first_batch,
        in_second_batch,
        in_second_batch,
        in_third_batch,
    ):
        totals.merge(summary.filter(batch_filter))
    return totals.read()


def line_identifier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each detail line's identifiers into the count-prefixed list used in the export."""
    return identifiers.pack_identifiers(
        identifiers.filter_exportable_identifiers(
            inputs.load_identifiers(TableFolder(spark, data_dir))
        )
    )


def detail_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot well-known identifiers into columns and write one row per detail line."""
    return billing_tables.store_identifier_columns(
        TableFolder(spark, data_dir), make_work_path(spark, "identifiers")
    )


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find values that occur in at least 2% of an identifier's rows."""
    return identifiers.find_frequent_values(
        inputs.load_identifiers(TableFolder(spark, data_dir))
    )


def summary_detail_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join last month's vCPU charges for the web accounts to their matching detail rows."""
    tables = TableFolder(spark, data_dir)
    return billing_tables.drill_down(
        tables, LAST_MONTH, settings.SPOT_CHECK_ACCOUNTS, settings.SPOT_CHECK_RATE
    )


def summary_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summaries with details, reporting unit or amount mismatches and rows missing from either side."""
    return billing_tables.reconcile_charges(
        TableFolder(spark, data_dir), make_work_path(spark, "reconciliation")
    )


def billing_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detail lines with missing, orphaned, unknown, duplicate or shared identifiers."""
    tables = TableFolder(spark, data_dir)
    return billing_checks.find_integrity_violations(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )


def reposted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that post duplicate charges, with the double-billed amount."""
    return billing_checks.reposted_loads(
        inputs.load_detail(TableFolder(spark, data_dir))
    )


def mispriced_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary rows whose amount differs from units times rate by more than one cent."""
    return billing_checks.mispriced_summaries(
        inputs.load_summary(TableFolder(spark, data_dir))
    )


def account_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's charges month over month, including new and churned accounts."""
    return revenue.compute_month_over_month(
        inputs.load_summary(TableFolder(spark, data_dir))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and billed accounts by month, rate table and rate code, with subtotals and a grand total."""
    return revenue.revenue_rollup(inputs.load_summary(TableFolder(spark, data_dir)))


def top_accounts_per_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by charges for each rate code and month."""
    return revenue.get_top_accounts(inputs.load_summary(TableFolder(spark, data_dir)))


def chargeback_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's monthly detail charges to the cost centers on its lines."""
    tables = TableFolder(spark, data_dir)
    return revenue.compute_chargeback(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )


def rate_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each rate's price history from billed charges."""
    return revenue.find_price_changes(inputs.load_summary(TableFolder(spark, data_dir)))


def late_billed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage billed after the month in which it occurred, and restate each affected month."""
    return revenue.late_billed_usage(inputs.load_summary(TableFolder(spark, data_dir)))


def server_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of the account each server was billed to."""
    tables = TableFolder(spark, data_dir)
    return servers.build_ownership_history(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )


def approx_active_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct billed servers per day, per month and overall."""
    tables = TableFolder(spark, data_dir)
    return servers.estimate_active_servers(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared or transferred servers."""
    tables = TableFolder(spark, data_dir)
    return servers.group_linked_accounts(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )


def account_charge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's charges for the current month from its trend over the previous three months."""
    summary = inputs.load_summary(TableFolder(spark, data_dir))
    return forecast_charges(summary, settings.TREND_DAYS, settings.THIS_MONTH.days)


def account_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into up to six segments by their share of spend per rate code."""
    return learning.segment_accounts(
        TableFolder(spark, data_dir), make_work_path(spark, "account-segments")
    )
