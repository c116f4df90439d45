"""Queries that route usage lines according to the region rules."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import routing
from meterworks.operators.records import LINE_KEY
from meterworks.plans import inputs, splitting
from meterworks.queries.settings import FIRST_SPLIT_DATE, LATER_SPLIT_DATE, LOG_DATE
from meterworks.session import make_work_path
from meterworks.sources import TableFolder


def split_usage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every usage line to the production or non-production text output, and return it with its route."""
    tables = TableFolder(spark, data_dir)
    output = make_work_path(spark, "split")
    return splitting.split_usage(tables, LOG_DATE, output, output).select(
        *LINE_KEY, "route", "line"
    )


def reroute_after_go_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a split, advance it to a later log date, and return the lines rerouted to production."""
    tables = TableFolder(spark, data_dir)
    rules = inputs.load_region_rules(tables)
    split = splitting.StoredSplit(spark, make_work_path(spark, "reroute"))
    split.create(inputs.usage_lines(tables), rules, FIRST_SPLIT_DATE)
    return split.advance(rules, LATER_SPLIT_DATE).select(*LINE_KEY, "region", "line")


def route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with ambiguous routing, per feed."""
    tables = TableFolder(spark, data_dir)
    return routing.route_conflicts(
        inputs.usage_lines(tables), inputs.load_region_rules(tables), LOG_DATE
    )


def region_go_live_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's go-live date and its line counts before and since that date."""
    tables = TableFolder(spark, data_dir)
    return routing.compute_go_live_volumes(
        inputs.usage_lines(tables), inputs.load_region_rules(tables)
    )
