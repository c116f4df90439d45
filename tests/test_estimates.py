"""Tests that sketch-based estimates stay within their documented error bounds of the exact results."""

import bisect

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from meterworks.operators.identifiers import find_frequent_values
from meterworks.operators.servers import estimate_active_servers
from meterworks.queries import billing, sql, usage
from tests.support import run_sql


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, sql.prepend_shared_ctes(query))[1]


def test_active_server_estimates_within_error_bounds(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """
        SELECT CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END,
               coalesce(day, month), count(DISTINCT server)
        FROM (SELECT server, start_date::DATE AS day, date_trunc('month', day)::DATE AS month FROM server_charges)
        WHERE day IS NOT NULL GROUP BY GROUPING SETS (day, month, ()) HAVING count(*) > 0
        """,
    )
    estimates = {
        (level, start): server_count
        for level, start, server_count in billing.approx_active_servers(
            spark, data_dir
        ).collect()
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[level, start] - server_count) <= max(3, 0.05 * server_count)
        for level, start, server_count in exact_counts
    )


def test_active_server_estimates_at_high_cardinality(spark):
    lines_df = spark.range(300_000).selectExpr(
        "1L AS load_tracking_uid", "id AS detail_uid", "1 AS detail_line"
    )
    detail_df = lines_df.withColumn(
        "start_date", expr("make_timestamp_ntz(2024, 1 + detail_uid % 3, 1, 0, 0, 0)")
    )
    tags_df = lines_df.withColumns(
        {"ident_name": lit("SERVER"), "ident_value": expr("string(detail_uid div 2)")}
    )
    for level, _, server_count in estimate_active_servers(detail_df, tags_df).collect():
        assert abs(server_count / (150_000 if level == "all" else 100_000) - 1) < 0.05


def test_arrival_delay_percentiles_within_error_bounds(spark, data_dir):
    exact_delays = run_exact_query(
        data_dir,
        """
        SELECT process, feed, list_sort(list(floor((epoch_us(arrived_at) - epoch_us(hour_start)) / 1e6)::BIGINT))
        FROM parsed_lines WHERE hour_start IS NOT NULL GROUP BY GROUPING SETS ((process, feed), process)
        """,
    )
    estimates = {
        (row.process, row.feed): row
        for row in usage.approx_arrival_delays(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_delays)
    for process, feed, delays in exact_delays:
        row, rank_tolerance = estimates[process, feed], 0.005 * len(delays) + 1
        assert row.record_count == len(delays) and row.p50_s <= row.p95_s <= row.p99_s
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.95, row.p95_s),
            (0.99, row.p99_s),
        ):
            ranks = range(
                bisect.bisect_left(delays, estimate) + 1,
                bisect.bisect_right(delays, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(delays)) <= rank_tolerance for rank in ranks
            )


def assert_frequency_estimates(estimate_rows: list, exact_counts: list[tuple]) -> None:
    estimates = {
        (name, value): (total_rows, estimate)
        for name, value, total_rows, estimate in estimate_rows
    }
    assert len(estimates) == len(estimate_rows) and estimates.keys() <= {
        (name, value) for name, value, _, _ in exact_counts
    }
    for name, value, count, total_rows in exact_counts:
        if (name, value) in estimates:
            assert (
                count >= 0.01 * total_rows and estimates[name, value][0] == total_rows
            )
            assert abs(estimates[name, value][1] - count) <= 0.01 * total_rows
        else:
            assert count < 0.02 * total_rows


def test_frequent_identifier_estimates_within_error_bounds(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """
        SELECT ident_name, ident_value, count(*), sum(count(*)) OVER (PARTITION BY ident_name)
        FROM tags WHERE ident_name IS NOT NULL AND ident_value IS NOT NULL GROUP BY 1, 2
        """,
    )
    assert_frequency_estimates(
        billing.approx_frequent_identifiers(spark, data_dir).collect(), exact_counts
    )


def test_frequent_identifier_estimates_at_high_cardinality(spark):
    value_expr = """
        CASE WHEN id % 50 = 0 THEN 'just in' WHEN id % 101 = 1 THEN 'just out' WHEN id > 196000 THEN ''
        ELSE string(id) END"""
    tags_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'SERVER' AS ident_name", f"{value_expr} AS ident_value"
    )
    exact_counts = (
        tags_df.groupBy("ident_name", "ident_value")
        .agg(F.count("*"), lit(200_000))
        .collect()
    )
    assert_frequency_estimates(find_frequent_values(tags_df).collect(), exact_counts)
