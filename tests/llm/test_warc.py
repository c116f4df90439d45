import base64
import gzip
import hashlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, unix_micros

from meterworks.llm import queries
from meterworks.llm.capture_index import build_capture_histories, merge_runs, url_key
from meterworks.llm.warc import read_archives, write_archives
from tests.llm.support import generate_text, read_parquet_rows, table
from tests.support import assert_same_rows

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Synthetic test pages.
PAGES = [
    (5, "http://a.example/", "same", START),
    (3, "http://b.example/", "same", START),
    (3, "http://b.example/", "same", START),
    (7, None, None, None),
    (8, "", "", START),
    (
        9,
        "http://c.example/a b\r\nWARC-Type: x",
        "é\r\n\r\nWARC/1.1\r\n\r\n",
        START + timedelta(microseconds=7),
    ),
    (-1, "http://d.example/ü", generate_text(1, 60_000), START),
    (None, "http://e.example/", "same", START),
]


def make_pages_df(spark, rows):
    timestamp_type = pa.timestamp("us", "UTC")
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
        captured_at=timestamp_type,
    )


def expected_records(rows: list[tuple]) -> list[tuple]:
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in rows
        if page_id is not None
    ]
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads, reverse=True)
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if min_id_by_payload[payload] == page_id
            else ("revisit", min_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_edge_case_pages_round_trip_through_archives(spark, output):
    manifest = write_archives(make_pages_df(spark, PAGES), output, archive_bytes=600)
    (Path(output) / "archives" / "left-by-a-lost-task.warc.gz").write_bytes(
        b"junk made up for the test"
    )
    captures = (
        read_archives(manifest, with_payload=True)
        .withColumn("micros", unix_micros("captured_at"))
        .collect()
    )
    actual = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in captures
    ]
    assert_same_rows(
        actual, expected_records([(page_id, html) for page_id, _, html, _ in PAGES])
    )
    by_id = {row.page_id: row for row in captures}
    assert [by_id[page_id].url for page_id in (7, 8, 9)] == [
        None,
        "",
        "http://c.example/a%20b%0D%0AWARC-Type:%20x",
    ]
    assert [by_id[page_id].payload for page_id in (5, 9, -1)] == [
        None,
        PAGES[5][2].encode(),
        PAGES[6][2].encode(),
    ]
    assert (by_id[7].micros, by_id[9].micros - by_id[8].micros) == (0, 7)
    for row in captures:
        record = gzip.decompress(
            Path(row.archive.removeprefix("file:")).read_bytes()[row.offset :][
                : row.length
            ]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )

    # Truncate the archive to simulate corruption.
    archive_path = Path(by_id[-1].archive.removeprefix("file:"))
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(PythonException, match=f"{archive_path.name} is damaged"):
        read_archives(manifest).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    captures_df = read_archives(
        write_archives(make_pages_df(spark, PAGES), output, min_revisit_bytes=1)
    )
    assert_same_rows(
        captures_df.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [(5, 3)],
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A?z=1&b=2#top": "com,example)/A?b=2&z=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "no address": "no address",
        None: "",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], url=pa.string())
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_histories_are_globally_sorted_when_hot_url_spans_multiple_ranges(
    spark, output
):
    hosts = ["hot" if i % 2 else f"é{i % 17}" for i in range(400)]
    timestamps = [START + timedelta(hours=i * 37 % 50) for i in range(400)]
    rows = [
        (i, f"http://{hosts[i]}.example/", f"page {i % 90}", timestamps[i])
        for i in range(400)
    ]
    captures_df = read_archives(
        write_archives(make_pages_df(spark, rows), output, archive_bytes=9_000)
    )
    index_rows = sorted(
        build_capture_histories(captures_df, captures_per_range=30).collect()
    )
    assert [row.position for row in index_rows] == list(range(400))
    assert [row.page_id for row in index_rows] == sorted(
        range(400), key=lambda i: (f"{hosts[i]})", timestamps[i], i)
    )
    hot_url_history = [
        (row.capture_number, row.url_captures)
        for row in index_rows
        if row.url_key == "example,hot)/"
    ]
    assert hot_url_history == [
        (capture_number, 200) for capture_number in range(1, 201)
    ]


def test_empty_input_returns_empty_index(spark, output):
    assert (
        build_capture_histories(
            read_archives(write_archives(make_pages_df(spark, []), output))
        ).collect()
        == []
    )


def test_archived_captures_query_returns_every_page(spark, data_dirs):
    result_df = queries.archived_captures(spark, data_dirs["tiny"])
    expected = expected_records(
        read_parquet_rows(data_dirs["tiny"], "pages", "page_id", "html")
    )
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)


def test_capture_with_changed_content_retains_payload(spark, output):
    rows = [(1, "u", "old", None), (2, "v", "old", None), (2, "v", "new", None)]
    captures_df = read_archives(
        write_archives(make_pages_df(spark, rows), output), with_payload=True
    )
    result_df = captures_df.select(
        "page_id", "record_type", "refers_to", col("payload").cast("string")
    )
    assert_same_rows(
        result_df,
        [
            (1, "response", None, "old"),
            (2, "revisit", 1, None),
            (2, "response", None, "new"),
        ],
    )
