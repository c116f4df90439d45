"""Test that each stream matches its batch query across multiple micro-batches, a restart and a crash."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id, udf

from meterworks.operators.job_logs import get_active_jobs
from meterworks.plans import inputs
from meterworks.queries import sql
from meterworks.sinks import versioned
from meterworks.sources import TableFolder
from meterworks.streaming import charges, deliveries, jobs, usage
from tests.support import (
    NOW,
    assert_same_rows,
    make_job_log,
    provider_lines,
    make_usage_record,
    make_upload_row,
    make_usage_line,
    write_parquet,
)

START = datetime(2024, 2, 1)

# Stream name -> (source table, column the input must be ordered by or None for any order, runner).
STREAMS = {
    "stream_collect_files": (
        "upload_files",
        None,
        lambda df, tables, now, output: deliveries.collect_files(df, output),
    ),
    "stream_route_records": (
        "usage_lines",
        None,
        lambda df, tables, now, output: usage.route_records(
            df, inputs.load_region_rules(tables), output
        ),
    ),
    "stream_missing_hours": (
        "usage_lines",
        "arrived_at",
        lambda df, tables, now, output: usage.watch_missing_hours(
            df, inputs.load_feeds(tables), START, now, output
        ),
    ),
    "stream_record_quality": (
        "usage_lines",
        None,
        lambda df, tables, now, output: usage.count_record_quality(df, output),
    ),
    "stream_drop_resent_lines": (
        "usage_lines",
        "arrived_at",
        lambda df, tables, now, output: usage.deduplicate_lines(df, output),
    ),
    "stream_stale_jobs": (
        "job_logs",
        "modified_at",
        lambda df, tables, now, output: jobs.watch_stale_jobs(df, now, output),
    ),
    "stream_job_errors": (
        "job_logs",
        None,
        lambda df, tables, now, output: jobs.report_job_errors(
            df, get_active_jobs(inputs.load_job_documents(tables)), output
        ),
    ),
    "stream_month_to_date_charges": (
        "bill_summary",
        None,
        lambda df, tables, now, output: charges.track_month_to_date(df, output),
    ),
}


class LandingTable:
    """A streaming source table that is appended to one Parquet file at a time."""

    def __init__(self, spark, folder: Path, table: str):
        self.tables = TableFolder(spark, folder)
        self.table = table
        self.files = 0

    def add(self, *rows: dict):
        self.files += 1
        path = Path(
            self.tables.folder, f"{self.table}.parquet", f"{self.files}.parquet"
        )
        staging_path = path.with_name("_unfinished")
        write_parquet(staging_path, self.table, rows)
        os.utime(staging_path, (self.files, self.files))
        staging_path.rename(path)
        return self.tables.stream(self.table, files_per_batch=1)


def simulate_crash_before_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def test_gap_is_emitted_when_hour_closes_and_never_retracted(
    spark, source_of, tmp_path, output
):
    feeds = inputs.load_feeds(source_of(provider_lines=provider_lines("s1_NORTH_nova")))
    landing = LandingTable(spark, tmp_path, "usage_lines")

    def get_gaps_at(minutes: int, *arrivals: tuple[str, int]) -> list[int]:
        lines = [
            make_usage_line(
                make_usage_record(hour), arrived_at=START + timedelta(minutes=offset)
            )
            for hour, offset in arrivals
        ]
        gaps_df = usage.watch_missing_hours(
            landing.add(*lines),
            feeds,
            START,
            START + timedelta(minutes=minutes),
            output,
        )
        return sorted(row.hour_start.hour for row in gaps_df.collect())

    assert get_gaps_at(119, ("01:00:00", 90), ("04:00:00", 100)) == []
    assert get_gaps_at(120) == [0]
    assert get_gaps_at(420, ("00:00:00", 120), ("02:00:00", 239)) == [0, 3, 5]
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoints/missing_hours/offsets/0").read_text()
    )


def test_hour_backlog_is_stored_as_one_row_per_feed_and_day(
    spark, source_of, tmp_path, output
):
    feeds = inputs.load_feeds(
        source_of(provider_lines=provider_lines("s1_NORTH_nova", "silent_nova"))
    )
    lines_df = LandingTable(spark, tmp_path, "usage_lines").add(
        *(make_usage_line(make_usage_record(f"{n:02d}:00:00"), n) for n in range(24))
    )
    gaps_df = usage.watch_missing_hours(
        lines_df, feeds, START + timedelta(hours=3), START + timedelta(hours=60), output
    )
    missing_hours = {"s1_NORTH_nova": range(24, 59), "silent_nova": range(3, 59)}
    expected = [
        (feed, START + timedelta(hours=hour))
        for feed, hours in missing_hours.items()
        for hour in hours
    ]
    assert_same_rows(gaps_df.select("feed", "hour_start"), expected)
    assert not Path(output, "checkpoints/missing_hours/state").exists()
    version_counts_df = (
        spark.read.parquet(f"{output}/watched_hours").groupBy("version").count()
    )
    assert_same_rows(version_counts_df, [(0, 2 * 3), (1, 2)])


@pytest.mark.parametrize("table, skip", [("watched_hours", 2), ("missing_hours", 1)])
def test_gaps_are_emitted_per_batch_and_not_duplicated_on_restart(
    spark, source_of, tmp_path, stop_at, output, table, skip
):
    feeds = inputs.load_feeds(source_of(provider_lines=provider_lines("s1_NORTH_nova")))
    landing = LandingTable(spark, tmp_path, "usage_lines")
    now = START + timedelta(hours=9)
    for hour in (3, 6):
        lines_df = landing.add(
            make_usage_line(
                make_usage_record(f"0{hour}:00:00"),
                hour,
                arrived_at=START + timedelta(hours=hour),
            )
        )
    stop_at(table, skip)
    with pytest.raises(StreamingQueryException):
        usage.watch_missing_hours(lines_df, feeds, START, now, output)
    (success_marker,) = Path(output).glob("missing_hours/*/_SUCCESS")
    assert sorted(
        row.hour_start.hour
        for row in spark.read.parquet(str(success_marker.parent)).collect()
    ) == [0, 1]
    gaps_df = usage.watch_missing_hours(lines_df, feeds, START, now, output)
    assert sorted(row.hour_start.hour for row in gaps_df.collect()) == [
        0,
        1,
        2,
        4,
        5,
        7,
    ]


def test_stale_job_alert_fires_once_and_only_after_threshold(spark, tmp_path, output):
    landing = LandingTable(spark, tmp_path, "job_logs")

    def get_alerts_at(seconds: int, *logs: tuple[str, int]) -> list[tuple]:
        rows = [
            make_job_log(job, str(offset), START + timedelta(seconds=offset))
            for job, offset in logs
        ]
        alerts_df = jobs.watch_stale_jobs(
            landing.add(*rows), START + timedelta(seconds=seconds), output
        )
        return sorted(
            (row.job_id, (row.last_log_at - START).seconds)
            for row in alerts_df.collect()
        )

    assert get_alerts_at(600, ("gone", 0), ("steady", 0)) == []
    assert get_alerts_at(601, ("steady", 600), ("ahead of the clock", 5000)) == [
        ("gone", 0)
    ]
    assert get_alerts_at(9000) == [
        ("ahead of the clock", 5000),
        ("gone", 0),
        ("steady", 600),
    ]


def test_long_running_stream_processes_files_as_they_arrive(
    spark, source_of, tmp_path, output
):
    landing = LandingTable(spark, tmp_path, "usage_lines")
    rules = inputs.load_region_rules(source_of())
    with ThreadPoolExecutor() as pool:
        lines_df = landing.add(make_usage_line("NORTH"))
        future = pool.submit(
            usage.route_records, lines_df, rules, output, timedelta(seconds=1)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            landing.add(make_usage_line("WEST"))
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result().select("line", "route"),
        [("NORTH", "prod"), ("WEST", "non_prod")],
    )


def test_replay_is_idempotent_for_records_and_quarantine(spark, tmp_path, output):
    landing = LandingTable(spark, tmp_path, "usage_lines")
    lines = [make_usage_line(make_usage_record()), make_usage_line('"cut', 2)]
    landing.add(*lines)
    assert usage.deduplicate_lines(landing.add(*lines), output).count() == 1
    quarantined_df = spark.read.parquet(f"{output}/first_arrivals").filter(
        "status = 'quarantined'"
    )
    assert_same_rows(
        quarantined_df.select("line", "reason"), [('"cut', "unclosed_quote")]
    )


def test_deduplication_keeps_partitions_under_bytes_per_task(
    spark, settings, monkeypatch, tmp_path, output
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.meterworks.bytesPerTask": "30000",
        }
    )
    original_without_keys = versioned.without_keys
    partition_sizes = []

    def record_partition_sizes(rows, known, keys):
        unmatched_df = original_without_keys(rows, known, keys)
        for df in (rows, unmatched_df):
            partition_sizes.extend(
                size
                for _, size in df.groupBy(spark_partition_id())
                .agg(F.sum(length("line")))
                .collect()
            )
        return unmatched_df

    monkeypatch.setattr(versioned, "without_keys", record_partition_sizes)
    landing = LandingTable(spark, tmp_path, "usage_lines")
    lines = [
        make_usage_line(make_usage_record(server=f"srv-{i}"), i) for i in range(1_500)
    ]
    landing.add(*lines[:800])
    deduplicated_df = usage.deduplicate_lines(landing.add(*lines[700:]), output)
    assert_same_rows(
        deduplicated_df.select("line"), [(line["line"],) for line in lines]
    )
    assert max(partition_sizes) < 30_000


def test_batch_is_scanned_once_to_plan_and_once_to_deduplicate(
    spark, monkeypatch, tmp_path, output
):
    original_for_each_batch = usage.for_each_batch
    rows_read = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    def run_with_row_counter(rows, output, name, apply, every):
        count_udf = udf(count_row, "boolean", useArrow=False).asNondeterministic()
        original_for_each_batch(
            rows,
            output,
            name,
            lambda batch_df, batch_id: apply(batch_df.filter(count_udf()), batch_id),
            every,
        )

    monkeypatch.setattr(usage, "for_each_batch", run_with_row_counter)
    landing = LandingTable(spark, tmp_path, "usage_lines")
    lines = [
        make_usage_line(make_usage_record(server=f"srv-{i}"), i) for i in range(30)
    ]
    landing.add(*lines[:20])
    assert usage.deduplicate_lines(landing.add(*lines[10:]), output).count() == 30
    assert rows_read.value == 2 * 40


def test_deduplication_handles_empty_batches_null_keys_and_duplicates(
    spark, tmp_path, output
):
    landing = LandingTable(spark, tmp_path, "usage_lines")
    line = make_usage_line(make_usage_record())
    lines = [
        line,
        *(line | {name: None} for name in ("process", "feed", "file_date", "line")),
    ]
    assert usage.deduplicate_lines(landing.add(), output).count() == 0
    landing.add(line | {"file_date": None})
    landing.add(*lines, *lines)
    landing.add()
    deduplicated_df = usage.deduplicate_lines(landing.add(*lines), output)
    columns = ["process", "feed", "file_date", "line"]
    assert_same_rows(
        deduplicated_df.select(columns),
        [tuple(row[name] for name in columns) for row in lines[:-1]],
    )
    quarantined_df = spark.read.parquet(f"{output}/first_arrivals").filter(
        "status = 'quarantined'"
    )
    assert_same_rows(quarantined_df.select("line"), [(None,)])


def test_deduplication_prunes_partitions_to_batch_dates(spark, tmp_path, output):
    landing = LandingTable(spark, tmp_path, "usage_lines")
    later_date = NOW.date()
    usage.deduplicate_lines(
        landing.add(
            make_usage_line(make_usage_record()),
            make_usage_line(make_usage_record(), day=later_date),
        ),
        output,
    )
    (pruned_file,) = Path(output).glob(
        "first_arrivals/*/file_date=2024-02-01/**/*.parquet"
    )
    pruned_file.write_text("made up for the test: reading this would fail")
    lines_df = landing.add(
        make_usage_line(make_usage_record(), day=later_date),
        make_usage_line(make_usage_record("01:00:00"), 2, day=later_date),
    )
    assert (
        usage.deduplicate_lines(lines_df, output)
        .filter(f"file_date = '{later_date}'")
        .count()
        == 2
    )


def test_uncollectable_deliveries_are_quarantined_once_across_restart(
    spark, tmp_path, stop_at, output
):
    invalid_uploads = [
        make_upload_row("notes.txt", "x", NOW),
        make_upload_row("20240201.txt", "x", NOW, process="trial"),
    ]
    uploads_df = LandingTable(spark, tmp_path, "upload_files").add(
        make_upload_row("20240201.txt", "é\n", NOW), *invalid_uploads, *invalid_uploads
    )
    stop_at("collected_lines")
    with pytest.raises(StreamingQueryException):
        deliveries.collect_files(uploads_df, output)
    assert_same_rows(
        deliveries.collect_files(uploads_df, output).select("line_count", "line_bytes"),
        [(1, 2)],
    )
    reasons_df = spark.read.parquet(f"{output}/stray_deliveries").select("reason")
    assert_same_rows(reasons_df, [("bad_file_name",), ("unknown_process",)])
