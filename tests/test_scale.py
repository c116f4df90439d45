"""Skew mitigations for hot keys return exact results and appear in the physical plans."""

import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from meterworks.operators import job_logs, metering, routing, usage_audit
from meterworks.operators.billing_report import last_detail_lines
from meterworks.operators.components import connected_components
from meterworks.operators.frames import repartition_for_explode
from meterworks.operators.job_history import find_failure_episodes
from meterworks.operators.joins import (
    lookup_join,
    filter_by_keys,
    salted_join,
    without_keys,
)
from meterworks.operators.sequences import (
    with_range_buckets,
    replicate_rows,
    with_previous_row,
)
from meterworks.periods import Period
from meterworks.plans import billing_export, inputs
from meterworks.queries import billing, deliveries, usage
from meterworks.sinks.versioned import MergeTable
from meterworks.sources import TableFolder
from tests.support import (
    NOW,
    assert_same_rows,
    get_final_plan,
    make_usage_record,
    get_shuffled_columns,
    get_shuffle_row_counts,
    make_summary_row,
    make_usage_line,
)


def find_file_scans(plan: str, column: str) -> list[str]:
    """Return the plan's file scans that read `column`."""
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and re.search(rf"ReadSchema: .*\b{column}:", line)
    ]


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def large(settings):
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def unmerged(settings):
    """Disable AQE coalescing so small shuffle partitions stay separate."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def tables(spark, data_dirs, large):
    return TableFolder(spark, data_dirs["tiny"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_hot_key_against_unmaterialized_aggregate(
    spark, large, settings, how
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").agg(F.max("value").alias("most")), ["key"], how
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == (0 if how == "left_anti" else 90_000)


def test_literal_row_does_not_trigger_broadcast_in_anti_join(spark, large):
    df = spark.range(10).union(spark.range(1).select(lit(None).cast("bigint")))
    unmatched_df = without_keys(df, spark.range(1, 100), ["id"])
    assert "Broadcast" not in get_final_plan(unmatched_df)
    assert_same_rows(unmatched_df, [(0,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("value", ["id div 7", "0"], ids=["different rows", "copies"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, large, settings, how, value
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = spark.range(903).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", f"{value} AS a"
    )
    right_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS b"
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, rows_per_salt=5)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))
    assert (
        max_partition_fraction(salted_df)
        < 0.3
        < max_partition_fraction(left_df.join(right_df, "key", how))
    )


def test_previous_row_matches_lag_across_hours(spark):
    ts_expr = (
        "TIMESTAMP_NTZ '1969-12-31' + make_dt_interval(0, 0, 0, id * id) AS moment"
    )
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS key", ts_expr, "id AS value"
    )
    lag_col = lag(struct("moment", "value")).over(
        Window.partitionBy("key").orderBy("moment")
    )
    assert_same_rows(
        with_previous_row(df, ["key"], "moment", ["value"]),
        df.withColumn("previous", lag_col),
    )


@pytest.mark.parametrize(
    "count", [30, 3_000], ids=["stretches of a row or two", "long stretches"]
)
def test_burst_is_split_into_range_buckets_and_previous_row_matches_lag(
    spark, unmerged, count
):
    ts_expr = "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-03-04') AS moment"
    df = spark.range(count).selectExpr(
        "if(id % 4 = 0, id % 50, NULL) AS key", ts_expr, "nullif(id % 3, 0) AS value"
    )
    bucket_sizes_df = (
        with_range_buckets(df, ["key", "moment"], "stretch").groupBy("stretch").count()
    )
    assert max(size for _, size in bucket_sizes_df.collect()) <= count / 10
    lag_col = lag(struct("moment", "value")).over(
        Window.partitionBy("key").orderBy("moment")
    )
    assert_same_rows(
        with_previous_row(df, ["key"], "moment", ["value"]),
        df.withColumn("previous", lag_col),
    )


def test_failure_episodes_span_range_buckets_when_job_logs_share_a_timestamp(
    spark, unmerged
):
    rng = random.Random(0)
    failed_by_path = {
        f"{i:04d}": 300 <= i < 700 or i >= 1_100 or rng.random() < 0.5
        for i in range(1_200)
    }
    rows = [
        (path, "busy", NOW, "" if failed else "<Log/>")
        for path, failed in failed_by_path.items()
    ]
    logs_df = spark.createDataFrame(
        rows, "path string, job_id string, modified_at timestamp_ntz, xml string"
    )
    episodes = [
        list(paths)
        for failed, paths in itertools.groupby(failed_by_path, failed_by_path.get)
        if failed
    ]
    expected = [
        (paths[0], len(paths), None if paths[-1] == max(failed_by_path) else 0)
        for paths in episodes
    ]
    assert_same_rows(
        find_failure_episodes(logs_df).select("first_path", "run_count", "recovery_s"),
        expected,
    )


def test_replicate_rows_distributes_large_range_across_partitions(spark):
    replicated_df = replicate_rows(spark.range(1), lit(1_000_001), "number")
    stats = replicated_df.agg(
        count_distinct("number"), F.count("*"), F.max("number")
    ).first()
    assert tuple(stats) == (1_000_001, 1_000_001, 1_000_000)
    assert max_partition_fraction(replicated_df) < 0.3


def test_explode_after_distinct_is_distributed_across_partitions(spark):
    keys_df = spark.range(1_000).select((col("id") % 200).alias("key")).distinct()
    assert (
        max_partition_fraction(
            repartition_for_explode(keys_df).withColumn(
                "copy", explode(sequence(lit(1), lit(9)))
            )
        )
        < 0.3
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1_000), 1_000)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 2_000))]
    edges += [
        (rng.randrange(2_000, 3_000), rng.randrange(2_000, 3_000)) for _ in range(500)
    ]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = MergeTable(spark, output, "key string, value int, month int", ["month"])
    table.upsert(
        spark.createDataFrame([("a", 1, 1), (None, 2, 2), ("b", 3, 2)], table.schema),
        ["month", "key"],
    )
    table.upsert(spark.createDataFrame([(None, 4, 2)], table.schema), ["month", "key"])
    assert_same_rows(table.read(), [("a", 1, 1), (None, 4, 2), ("b", 3, 2)])
    assert table.superseded_folders() == [f"{output}/version=0/month=2"]


def test_export_pushes_filters_down_to_all_three_large_tables(tables):
    plan = get_final_plan(
        last_detail_lines(
            inputs.load_summary(tables, Period(2024, 2)), inputs.load_detail(tables)
        )
    )
    assert all("EqualTo(period,2)" in scan for scan in find_file_scans(plan, "period"))
    (detail_scan,) = find_file_scans(plan, "accounting_start_date")
    assert (
        "GreaterThanOrEqual(accounting_start_date" in detail_scan
        and "money_value" not in detail_scan
    )
    assert "Broadcast" not in plan and "Cartesian" not in plan
    (idents_scan,) = find_file_scans(
        get_final_plan(billing_export.build_export_rows(tables, "2024-03-04", "%")),
        "ident_value",
    )
    assert "GreaterThanOrEqual(detail_uid" in idents_scan


@pytest.mark.parametrize("max_broadcast", [3, 2])
def test_keys_are_broadcast_only_within_row_count_threshold(
    spark, large, max_broadcast
):
    filtered_df = filter_by_keys(
        spark.range(100), spark.range(10, 21, 5), ["id"], max_broadcast
    )
    assert ("Broadcast" in get_final_plan(filtered_df)) == (max_broadcast == 3)
    assert_same_rows(filtered_df, [(10,), (15,), (20,)])


def test_usage_audit_scans_and_parses_lines_once(tables):
    args = (
        tables.read("file_listing"),
        tables.read("usage_lines"),
        Period(2024, 2).days,
        range(24),
    )
    plan = get_final_plan(usage_audit.audit_usage(inputs.load_providers(tables), *args))
    (lines_scan,) = find_file_scans(plan, "file_date")
    assert (
        "LessThanOrEqual(file_date,2024-02-29)" in lines_scan
        and "arrived_at" not in lines_scan
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("count, width", [(200, 10), (2_000, 10), (200, 2_000)])
def test_deduplication_partition_count_scales_with_text_size(
    source_of, settings, count, width
):
    settings(
        {"spark.sql.shuffle.partitions": "2", "spark.meterworks.bytesPerTask": "50000"}
    )
    texts = [make_usage_record(server=str(i).zfill(width)) for i in range(count)] * 2
    lines_df = source_of(
        usage_lines=[make_usage_line(text, i) for i, text in enumerate(texts)]
    ).read("usage_lines")
    totals_df = metering.aggregate_usage(lines_df).select("units", "measure_count")
    shuffle = re.search(
        r"Exchange hashpartitioning\([^)]*line#\d+, (\d+)\)(.*)",
        get_final_plan(totals_df),
        re.DOTALL,
    )
    assert sum(map(len, texts)) / int(shuffle[1]) < 50_000
    assert "Aggregate" not in shuffle[2]
    assert_same_rows(totals_df, [(count, count)])


def test_hourly_server_usage_is_partially_aggregated_before_shuffle(source_of):
    servers = range(30)
    hours = [f"{hour:02d}:00:00" for hour in range(24)]
    texts = [
        make_usage_record(hour, f"srv-{i}").replace('"A1"', f'"A{i}"')
        for hour in hours
        for i in servers
    ]
    lines_df = source_of(
        usage_lines=[make_usage_line(text, i) for i, text in enumerate(texts)]
    ).read("usage_lines")
    totals_df = metering.aggregate_usage(lines_df).select("account_code", "units")
    assert get_shuffle_row_counts(totals_df) == [30, 30 * 24]
    assert_same_rows(totals_df, [(f"A{i}", 24) for i in servers])


@pytest.mark.parametrize("tag", ["SERVER", "HOST"], ids=["one server", "no server"])
def test_skewed_server_lines_are_distributed_across_partitions(
    source_of, settings, monkeypatch, tag
):
    settings({"spark.meterworks.bytesPerTask": "400000"})
    read_measures = metering.read_measures
    max_fractions = []

    def spy_read_measures(lines_df: DataFrame) -> DataFrame:
        max_fractions.append(max_partition_fraction(lines_df))
        return read_measures(lines_df)

    monkeypatch.setattr(metering, "read_measures", spy_read_measures)
    texts = [
        make_usage_record(units=str(i)).replace("SERVER", tag) for i in range(1_000)
    ] * 2
    texts += [make_usage_record(server=f"other-{i}") for i in range(1_000)]
    lines_df = source_of(
        usage_lines=[make_usage_line(text, i) for i, text in enumerate(texts)]
    ).read("usage_lines")
    assert_same_rows(
        metering.aggregate_usage(lines_df).select("units", "measure_count"),
        [(sum(range(1_000)) + 1_000, 2_000)],
    )
    assert max_fractions[0] < 0.2


@pytest.mark.parametrize(
    "task_bytes", ["50000", "50000000"], ids=["by line", "by server"]
)
def test_deduplicates_edge_case_lines_and_null_keys_regardless_of_partitioning(
    source_of, settings, task_bytes
):
    settings({"spark.meterworks.bytesPerTask": task_bytes})
    # The malformed lines are synthetic test data.
    incomplete = [None, "", ",SERVER,", '"cut,SERVER,x']
    complete = [
        make_usage_record(),
        make_usage_record(server="a,SERVER,b"),
        make_usage_record().replace("SERVER", "HOST"),
    ]
    rows = [make_usage_line(text) for text in incomplete + complete]
    rows += [
        make_usage_line(make_usage_record()) | {column: None}
        for column in ("process", "feed", "file_date")
    ]
    totals_df = metering.aggregate_usage(
        source_of(usage_lines=rows * 3).read("usage_lines")
    )
    day = rows[0]["file_date"]
    assert_same_rows(
        metering.filter_metered_totals(totals_df),
        [(day, "A1", "CPU", 5, 5), (None, "A1", "CPU", 1, 1)],
    )
    assert_same_rows(
        totals_df.dropna(subset="incomplete").select("incomplete.line"),
        [(text,) for text in incomplete],
    )
    assert metering.aggregate_usage(source_of().read("usage_lines")).count() == 0


def test_metered_vs_billed_shuffles_lines_once_then_only_totals(spark, source_of):
    day = date(2024, 2, 1)
    servers = range(10)
    hours = [f"{hour:02d}:00:00" for hour in range(24)]
    texts = [
        make_usage_record(hour, f"srv-{i}").replace('"A1"', f'"A{i}"')
        for hour in hours
        for i in servers
    ]
    texts += [texts[0], None, "", make_usage_record().replace("ACCOUNT_CODE", "OWNER")]
    lines = [make_usage_line(text, i) for i, text in enumerate(texts)]
    lines += [
        make_usage_line(make_usage_record(), day=date(2024, 3, 1)),
        make_usage_line(make_usage_record()) | {"file_date": None},
    ]
    summary_rows = [
        make_summary_row(f"A{i}", "CPU", day, "12", "1", "12")
        for i in [*servers, *servers[1:]]
    ]
    summary_rows += [
        summary_rows[0] | {column: None}
        for column in ("account_code", "rate_code", "resource_units")
    ]
    differences_df = usage.metered_vs_billed(
        spark, source_of(usage_lines=lines, bill_summary=summary_rows).folder
    )
    assert get_shuffle_row_counts(differences_df)[1:] == [len(servers), len(texts)]
    assert_same_rows(differences_df, [(day, "A0", "CPU", 24, 12, -12, "differs")])


def test_triage_scans_xml_only_for_recent_logs(tables):
    jobs_df = tables.read("job_logs").select("job_id").distinct()
    (xml_scan,) = find_file_scans(
        get_final_plan(
            job_logs.audit_latest_logs(jobs_df, tables.read("job_logs"), NOW)
        ),
        "xml",
    )
    assert "GreaterThanOrEqual(modified_at,2024-03-04T10:30)" in xml_scan


def test_routing_does_not_shuffle(tables):
    routed_df = routing.route_lines(
        tables.read("usage_lines"), inputs.load_region_rules(tables), date(2024, 2, 29)
    )
    assert "Exchange" not in get_final_plan(routed_df)


def test_top_accounts_are_limited_before_the_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(billing.top_accounts_per_rate(spark, tables.folder)),
    )


@pytest.mark.parametrize(
    "query", [deliveries.upload_reconciliation, usage.lost_usage_estimate]
)
def test_usage_lines_are_scanned_once_and_no_text_is_shuffled_or_sorted(
    spark, tables, query
):
    result_df = query(spark, tables.folder)
    shuffled_columns = get_shuffled_columns(result_df)
    assert shuffled_columns and not {"line", "content"} & shuffled_columns
    assert len(find_file_scans(get_final_plan(result_df), "line")) == 1


def test_export_filters_identifiers_before_salted_join_replicates_them(tables):
    plan = get_final_plan(
        billing_export.build_export_rows(tables, "2024-03-04", "%srv-prd%")
    )
    assert re.search(
        r"Join \[detail_uid#\d+L, detail_line#\d+, _salt#.*Filter [^\n]*srv-prd",
        plan,
        re.DOTALL,
    )
