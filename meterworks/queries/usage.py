"""Queries over the usage lines and the provider list."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.models.volume_anomalies import detect_volume_anomalies
from meterworks.operators import (
    coverage,
    metering,
    providers,
    record_quality,
    records,
    requests,
    servers,
    usage_audit,
)
from meterworks.plans import ingest, inputs
from meterworks.queries.settings import LAST_MONTH, THIS_MONTH, MONITORED_HOURS
from meterworks.session import make_work_path
from meterworks.sources import TableFolder


def parse_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each usage line into its fields and start time, or report its parse error."""
    parsed_df = records.parse_lines(TableFolder(spark, data_dir).read("usage_lines"))
    return parsed_df.select(*records.LINE_KEY, "fields", "start_time", "parse_error")


def provider_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line of the provider list, the process audited for it or why there is none."""
    return providers.provider_roster(
        inputs.load_providers(TableFolder(spark, data_dir))
    )


def unaudited_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that produce usage but are not covered by the hourly audit."""
    tables = TableFolder(spark, data_dir)
    return providers.unaudited_feeds(
        inputs.load_providers(tables), inputs.usage_lines(tables)
    )


def feed_day_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each audited feed's daily files for last month exist, are complete and valid, and were delivered."""
    tables = TableFolder(spark, data_dir)
    listing = tables.read("file_listing")
    lines = inputs.usage_lines(tables)
    return usage_audit.feed_day_readiness(
        inputs.load_feeds(tables), listing, lines, LAST_MONTH.days
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each audited feed's missing hours into intervals to backfill."""
    tables = TableFolder(spark, data_dir)
    return coverage.outage_intervals(
        inputs.load_feeds(tables), inputs.usage_lines(tables), MONITORED_HOURS
    )


def region_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which most of a region's feeds produced no records."""
    tables = TableFolder(spark, data_dir)
    return coverage.find_region_outages(
        inputs.load_feeds(tables), inputs.usage_lines(tables), MONITORED_HOURS
    )


def server_hour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find last month's unmetered hours within each server's lifetime, with the account to attribute them to."""
    return coverage.find_server_gaps(
        inputs.usage_lines(TableFolder(spark, data_dir)), LAST_MONTH.days
    )


def backfill_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each requested backfill range is now covered by its feed."""
    tables = TableFolder(spark, data_dir)
    return coverage.compute_range_coverage(
        requests.parse_feed_ranges(tables.read("run_requests")),
        inputs.usage_lines(tables),
    )


def recollection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minimal set of non-overlapping backfill ranges covering all requested hours that are still missing."""
    tables = TableFolder(spark, data_dir)
    return coverage.recollection_plan(
        requests.parse_feed_ranges(tables.read("run_requests")),
        inputs.usage_lines(tables),
    )


def metadata_gap_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the servers whose records lack required metadata, by missing key."""
    return record_quality.metadata_gap_sources(
        inputs.usage_lines(TableFolder(spark, data_dir))
    )


def misdated_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are in the wrong day's file or whose start time matches no hourly slot."""
    return record_quality.find_misdated_records(
        inputs.usage_lines(TableFolder(spark, data_dir))
    )


def double_metered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which multiple feeds metered the same server."""
    return record_quality.double_metered_hours(
        inputs.usage_lines(TableFolder(spark, data_dir))
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of record arrival delay, which indicate how long an audit should wait."""
    return record_quality.compute_arrival_delays(
        inputs.usage_lines(TableFolder(spark, data_dir))
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours this month whose record count is far above or below the feed's historical baseline."""
    return detect_volume_anomalies(
        inputs.usage_lines(TableFolder(spark, data_dir)), THIS_MONTH.days.first
    )


def daily_metered_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and write metered units per day, account and rate code, deduplicating resent lines."""
    return ingest.aggregate_metered_usage(
        TableFolder(spark, data_dir), make_work_path(spark, "metering")
    )


def metered_vs_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between last month's billed and metered units."""
    tables = TableFolder(spark, data_dir)
    return metering.metered_vs_billed(
        inputs.usage_lines(tables), inputs.load_summary(tables), LAST_MONTH.days
    )


def lost_usage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of last month's unmetered server hours, by account and rate code."""
    tables = TableFolder(spark, data_dir)
    return metering.estimate_unmetered_usage(
        inputs.usage_lines(tables),
        inputs.load_summary(tables, LAST_MONTH),
        LAST_MONTH.days,
    )


def server_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers with days last month that were metered but not billed, or billed but not metered."""
    tables = TableFolder(spark, data_dir)
    billed_server_days = servers.get_billed_server_days(
        inputs.load_detail(tables), inputs.load_identifiers(tables)
    )
    return metering.server_billing_gaps(
        inputs.usage_lines(tables), billed_server_days, LAST_MONTH.days
    )
