"""Incrementally loaded tables stay efficient to read."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from meterworks.periods import DayRange
from meterworks.plans.collection import CollectedFiles, collect_daily_files
from meterworks.sinks import versioned
from meterworks.sinks.versioned import AppendTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_final_plan,
    get_shuffled_columns,
    make_upload_row,
)


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_LEVEL", 2)


def test_compaction_bounds_folder_count_across_batches_and_an_interrupted_write(
    spark, stop_at, output
):
    table = AppendTable(spark, f"{output}/table", "id bigint, part int", ["part"])

    def append_batch(batch_no: int) -> None:
        table.append_missing(
            spark.range(2 * batch_no).withColumn("part", when(col("id") % 2 == 0, 1)),
            ["id"],
        )

    for batch_no in range(1, 10):
        if batch_no == 4:
            stop_at("table")
            with pytest.raises(InterruptedError):
                append_batch(batch_no)
        append_batch(batch_no)
        assert_same_rows(
            table.read(), [(i, None if i % 2 else 1) for i in range(2 * batch_no)]
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == 2 * batch_no.bit_count()
        )
    assert len(table.superseded_folders()) == 2 * (9 - 2)
    mtimes_before = get_file_mtimes(output)
    append_batch(9)
    assert get_file_mtimes(output) == mtimes_before


def test_single_day_read_prunes_partitions_and_does_not_shuffle_lines(
    spark, source_of, settings, output
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    days = DayRange.of("2024-02-01", "2024-02-02")
    first_day = date(2024, 2, 1)
    for batch_no in range(1, 4):
        uploads = [
            make_upload_row(
                "20240201.txt", f"copy {batch_no}", datetime(2024, 2, 3, batch_no)
            )
        ] * batch_no
        uploads += [
            make_upload_row(name, "once", datetime(2024, 2, 3), feed="f2")
            for name in ("20240201.txt", "20240202.txt")
        ]
        collect_daily_files(
            source_of(upload_files=uploads).read("upload_files"), days, output
        )
    table = CollectedFiles(spark, output)
    first_day_df = table.lines(DayRange.of(first_day)).select(
        "file_date", "feed", "line"
    )
    assert_same_rows(
        first_day_df, [(first_day, "f1", "copy 3"), (first_day, "f2", "once")]
    )
    assert_same_rows(
        table.files().select("line_count", "line_bytes"), [(1, 6), (1, 4), (1, 4)]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*file_date#\d+ <= 2024-02-01",
        get_final_plan(first_day_df),
    )
    assert "line" not in get_shuffled_columns(first_day_df)
