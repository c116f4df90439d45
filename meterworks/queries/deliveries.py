"""Queries over delivered files and the file listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterworks.operators import deliveries, listing
from meterworks.plans import collection
from meterworks.plans.provisional_charges import charge_deliveries
from meterworks.queries.settings import LAST_MONTH, LIST_PRICE_RATE_TABLE, THIS_MONTH
from meterworks.session import make_work_path
from meterworks.sources import TableFolder


def collect_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect last month's files as of month end, then rerun to include late and resent files."""
    uploads = TableFolder(spark, data_dir).read("upload_files")
    destination = make_work_path(spark, "collection")
    month_end_snapshot = uploads.filter(
        col("delivered_at") < lit(THIS_MONTH.days.first)
    )
    collection.CollectedFiles(spark, destination).collect(
        collection.filter_deliveries_by_days(month_end_snapshot, LAST_MONTH.days)
    )
    return collection.collect_daily_files(uploads, LAST_MONTH.days, destination)


def delivered_usage_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, split and meter last month's delivered files, and return their charges at list price."""
    return charge_deliveries(
        TableFolder(spark, data_dir),
        LAST_MONTH.days,
        LIST_PRICE_RATE_TABLE,
        make_work_path(spark, "charges"),
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra lines in each delivered file, compared with the collector's copy."""
    tables = TableFolder(spark, data_dir)
    return deliveries.reconcile_uploads(
        tables.read("upload_files"), tables.read("usage_lines")
    )


def files_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with lines added after delivery, which must be resent to be billed in full."""
    tables = TableFolder(spark, data_dir)
    return deliveries.files_to_resend(
        tables.read("upload_files"), tables.read("usage_lines")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery delay and resend frequency of daily files per feed and month."""
    return deliveries.delivery_lateness(
        TableFolder(spark, data_dir).read("upload_files")
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed by each redelivery."""
    return deliveries.redelivery_changes(
        TableFolder(spark, data_dir).read("upload_files")
    )


def directory_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count and total bytes under every directory, including empty and inactive ones."""
    return listing.compute_directory_sizes(
        TableFolder(spark, data_dir).read("file_listing")
    )
