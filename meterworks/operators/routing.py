"""Route usage lines to production or non-production based on the region names they contain.

Region names are matched as literal substrings. They are embedded in the query plan as constants, so routing is a
narrow transformation: no join, no shuffle, and one output row per input row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    size,
    when,
)

from meterworks.functions.text import contains_any, find_contained_names, text_array
from meterworks.operators.frames import (
    create_single_column_df,
    with_columns_computed_once,
)
from meterworks.operators.records import FEED
from meterworks.sources.configuration import RegionRules

PROD, NON_PROD = "prod", "non_prod"


def _build_go_live_map(rules: RegionRules) -> Column:
    go_live_dates = {
        name: str(day) for name, day in rules.go_live.items() if day is not None
    }
    return map_from_arrays(
        text_array(go_live_dates),
        text_array(go_live_dates.values()).cast("array<date>"),
    )


def _with_route(lines: DataFrame, in_production: Column) -> DataFrame:
    return lines.withColumn("route", when(in_production, PROD).otherwise(NON_PROD))


def route_lines(lines: DataFrame, rules: RegionRules, log_date: date) -> DataFrame:
    """Add `route`, set to prod if the line matches a region that is in production on `log_date`."""
    return _with_route(lines, contains_any(col("line"), rules.in_production(log_date)))


def route_by_file_date(lines: DataFrame, rules: RegionRules) -> DataFrame:
    """Add `route`, using each line's file date as the log date."""
    regions = rules.in_production(date.max)
    go_live = _build_go_live_map(rules)
    return _with_route(
        lines,
        contains_any(
            col("line"), regions, lambda region: go_live[region] <= col("file_date")
        ),
    )


def get_production_region(rules: RegionRules, log_date: date) -> Column:
    """Return the first matching region, in sort order, that is in production on `log_date`."""
    return get(find_contained_names(col("line"), rules.in_production(log_date)), 0)


def _count_lines_by_matched_regions(
    lines: DataFrame, rules: RegionRules, *keys: str
) -> DataFrame:
    """Count lines per combination of matched regions. Cardinality is low, so downstream steps are cheap."""
    lines_with_regions = with_columns_computed_once(
        lines, held=find_contained_names(col("line"), rules.go_live)
    )
    return lines_with_regions.groupBy(*keys, "file_date", "held").agg(
        count("*").alias("lines")
    )


def route_conflicts(lines: DataFrame, rules: RegionRules, log_date: date) -> DataFrame:
    """Count conflicting lines by feed and reason: no known region, mixed prod and non-prod, or multiple prod regions."""
    region_count = size("held")
    prod_region_count = size(
        array_intersect("held", text_array(rules.in_production(log_date)))
    )
    reason = (
        when(region_count == 0, "no_region")
        .when(prod_region_count.between(1, region_count - 1), "mixed")
        .when(prod_region_count > 1, "several_prod")
    )
    return (
        with_columns_computed_once(
            _count_lines_by_matched_regions(lines, rules, *FEED), reason=reason
        )
        .dropna(subset="reason")
        .groupBy(*FEED, "reason")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def compute_go_live_volumes(lines: DataFrame, rules: RegionRules) -> DataFrame:
    """Count the lines matching each configured region before and since its go-live date."""
    line_counts = _count_lines_by_matched_regions(lines, rules).select(
        explode("held").alias("region"), "file_date", "lines"
    )
    all_regions = create_single_column_df(
        lines.sparkSession, "region", list(rules.go_live)
    ).withColumn("lines", lit(0))
    is_live = col("file_date") >= col("go_live")
    return (
        line_counts.unionByName(all_regions, allowMissingColumns=True)
        .withColumn("go_live", _build_go_live_map(rules)[col("region")])
        .groupBy("region", "go_live")
        .agg(
            F.sum(when(is_live, 0).otherwise(col("lines"))).alias("lines_before"),
            F.sum(when(is_live, col("lines")).otherwise(0)).alias("lines_since"),
        )
    )
