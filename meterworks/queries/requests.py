"""Queries that validate and expand recorded run requests."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import requests
from meterworks.sources import TableFolder


def hourly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested range into hourly timestamps."""
    return requests.hourly_spine(TableFolder(spark, data_dir).read("run_requests"))


def delivery_request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each delivery audit request into the dates it covers."""
    return requests.delivery_request_days(
        TableFolder(spark, data_dir).read("run_requests")
    )


def usage_request_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each usage audit request into its expected date and start times."""
    return requests.usage_request_hours(
        TableFolder(spark, data_dir).read("run_requests")
    )
