"""The RawFiles and Database sources return the same tables as TableFolder."""

import os
from datetime import date, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from meterworks.errors import MissingInput
from meterworks.installation import Installation
from meterworks.periods import DayRange, Period
from meterworks.plans import audits, ingest, inputs
from meterworks.plans.audits import AuditRun
from meterworks.plans.billing_export import build_export_rows
from meterworks.plans.month_end_close import close_month
from meterworks.sources import Combined, Database, RawFiles, TableFolder
from meterworks.sources.schemas import get_schema
from tests.support import (
    CONFIG_DOCS,
    NOW,
    assert_same_rows,
    job_file,
    make_job_log,
    make_usage_record,
    get_shuffled_columns,
    write_files,
)

FEED = "collectors/nova_compute/s1_NORTH_nova"


@pytest.fixture
def installation(spark, tmp_path) -> RawFiles:
    hourly_records = [
        make_usage_record(f"{hour:02d}:00:00") for hour in range(24) if hour != 13
    ]
    files = {
        "providers.jsonl": '{"provider_name": "s1_NORTH_nova"}\r\n\n',
        f"{FEED}/20240201.txt": "\n".join(
            [*hourly_records[:2], "short", *hourly_records[2:]]
        ),
        f"{FEED}/20240202.txt": "",
        "upload/consolidation_nova_compute/f 1/20240201.txt": "é\r\n",
        "upload/consolidation_nova_compute/f 1/20240202.txt": "",
        "jobfiles/a.xml": job_file("", emptied="true", failing="true", unlogged="true")[
            "xml"
        ],
        "jobfiles/empty.xml": "",
        "logs/emptied/1.xml": make_job_log("emptied", "", NOW)["xml"],
        "logs/emptied/2.xml": "",
        "logs/failing/1.xml": make_job_log(
            "failing", "", NOW, '<message type="ERROR">boom</message>'
        )["xml"],
        "logs/unlogged/notes.txt": "no log",
        **{
            f"config/{document['doc_name']}.json": document["body"]
            for document in CONFIG_DOCS
        },
    }
    root = write_files(tmp_path / "site [a]", files)
    mtime = (NOW - timedelta(seconds=5)).replace(tzinfo=timezone.utc).timestamp()
    for name in files:
        os.utime(Path(root, name), (mtime, mtime))
    return RawFiles(spark, root)


@pytest.mark.parametrize(
    "table",
    [
        "usage_lines",
        "upload_files",
        "file_listing",
        "provider_lines",
        "config_docs",
        "job_files",
        "job_logs",
    ],
)
def test_raw_files_have_the_declared_schemas(installation, table):
    assert (
        installation.read(table).schema.simpleString()
        == get_schema(table).simpleString()
    )


def test_usage_audit_reads_raw_files(installation, output):
    run = AuditRun(output, "raw", NOW)
    days = DayRange.of("2024-02-01", "2024-02-02")
    findings_df = audits.run_usage_audit(installation, run, days, "all_day").findings
    assert_same_rows(
        findings_df.select("kind", "file_date", "start_time", "line_no"),
        [
            ("malformed_input", None, None, 2),
            ("malformed_input", date(2024, 2, 1), None, 3),
            ("missing_hour", date(2024, 2, 1), "13:00:00", None),
            *(
                ("missing_hour", date(2024, 2, 2), f"{hour:02d}:00:00", None)
                for hour in range(24)
            ),
        ],
    )


def test_triage_reads_xml_directories_and_flags_empty_files(installation, output):
    findings_df = audits.run_job_triage(
        installation, AuditRun(output, "raw", NOW)
    ).findings
    assert_same_rows(
        findings_df.select("kind", "job_id", "path"),
        [
            ("malformed_input", None, "jobfiles/empty.xml"),
            ("malformed_input", "emptied", "logs/emptied/2.xml"),
            ("job_error", "failing", "logs/failing/1.xml"),
            ("missing_log", "unlogged", None),
        ],
    )


def test_uploads_and_config_are_read_as_whole_files(installation):
    uploads_df = installation.read("upload_files").select(
        "feed", "file_name", "delivered_at", "content"
    )
    mtime = NOW - timedelta(seconds=5)
    assert_same_rows(
        uploads_df,
        [("f 1", "20240201.txt", mtime, "é\r\n"), ("f 1", "20240202.txt", mtime, "")],
    )
    assert inputs.load_region_rules(installation).in_production(date(2024, 2, 20)) == [
        "NORTH",
        "SOUTH",
    ]
    assert inputs.load_mail_groups(installation).recipients("Job_failures") == [
        "desk@corp.example",
        "ops@corp.example",
    ]
    with pytest.raises(MissingInput):
        installation.read("bill_summary")


def test_close_month_combines_raw_files_and_billing_tables(
    spark, installation, data_dirs, output
):
    billing = TableFolder(spark, data_dirs["tiny"])
    stages_df = close_month(
        Combined(billing, installation), "2024-03-04", "%", output
    ).select("stage", "row_count")
    export_count = build_export_rows(billing, "2024-03-04", "%").count()
    missing_files = 27
    missing_processes = 2 * 29
    malformed_lines = 2
    missing_hours = 1 + 28 * 24
    assert dict(stages_df.collect()) == {
        "collect": 1,
        "delivery_audit": missing_files + missing_processes,
        "usage_audit": missing_files + malformed_lines + missing_hours,
        "export": export_count,
    }


def test_missing_subdirectories_are_findings_but_missing_root_raises(
    spark, tmp_path, output
):
    source = RawFiles(
        spark,
        write_files(
            tmp_path / "site", {"providers.jsonl": '{"provider_name": "a_nova"}'}
        ),
    )
    run = AuditRun(output, "raw", NOW)
    findings_df = audits.run_usage_audit(source, run).findings
    assert_same_rows(
        findings_df.select("kind"), [("missing_directory",), ("missing_hour",)]
    )
    assert (
        audits.run_delivery_audit(source, run, "CURMON")
        .findings.filter("kind = 'missing_directory'")
        .count()
        == 3 * 3
    )
    with pytest.raises(MissingInput):
        RawFiles(spark, tmp_path / "absent")


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    root = write_files(
        tmp_path,
        {f"{FEED}/20240201.txt": "".join(f"{line_no}\n" for line_no in range(1, 3001))},
    )
    lines_df = RawFiles(spark, root).read("usage_lines").select("line_no", "line")
    assert_same_rows(lines_df, [(line_no, str(line_no)) for line_no in range(1, 3001)])


def test_reads_hidden_and_special_character_feed_names_and_preserves_bom(
    spark, tmp_path, output
):
    feeds = ["_f", ".f", "a:[b]", "_spark_metadata", "k=v", "{é} %41*"]
    files = {
        f"{tree}/p/{feed}/20240201.txt": '\ufeff"a,b,c,d\n'
        for tree in ("collectors", "upload")
        for feed in feeds
    }
    root = write_files(tmp_path / "site", files)
    counts_df = ingest.ingest_usage_tree(spark, f"{root}/collectors", output)
    assert_same_rows(
        counts_df.select("feed", "line_count", "record_count"),
        [(feed, 1, 1) for feed in feeds],
    )
    uploads_df = RawFiles(spark, root).read("upload_files").select("feed", "content")
    assert_same_rows(uploads_df, [(feed, '\ufeff"a,b,c,d\n') for feed in feeds])


def test_finds_underscore_prefixed_logs_and_uses_declared_encoding(
    spark, tmp_path, output
):
    def encode_log(encoding: str, actual_encoding: str | None = None) -> bytes:
        body = '<Log><Job name="J"><message/><message type=" ERROR">café</message></Job></Log>'
        return f"<?xml version='1.0' encoding='{encoding}'?>{body}".encode(
            actual_encoding or encoding
        )

    failing = {
        "_night/1.xml": encode_log("UTF-8"),
        "wide/_2.xml": encode_log("UTF-16"),
        "latin/1.xml": encode_log("ISO-8859-1"),
    }
    # These two logs are intentionally corrupt.
    corrupt = {
        "garbled/1.xml": encode_log("UTF-8", "latin-1"),
        "unknown/1.xml": encode_log("no-such-code", "utf-8"),
    }
    ignored = {"wide/.3.xml": b"", "wide/4.XML": b""}
    files = {
        f"logs/{path}": data for path, data in (failing | corrupt | ignored).items()
    }
    jobs_xml = job_file(
        "", **{path.partition("/")[0]: "true" for path in failing | corrupt}
    )["xml"]
    root = write_files(
        tmp_path / "site", files | {"jobfiles/_a.xml": jobs_xml.encode("utf-16")}
    )

    error = "Timestamp: None Message: café"
    columns = ["path", "message", "reason LIKE 'not well-formed%'"]
    findings_df = audits.run_job_triage(
        RawFiles(spark, root), AuditRun(output, "raw", NOW)
    ).findings
    assert_same_rows(
        findings_df.selectExpr(*columns),
        [
            *((f"logs/{path}", error, None) for path in failing),
            *((f"logs/{path}", None, True) for path in corrupt),
        ],
    )
    assert_same_rows(
        ingest.ingest_log_tree(spark, f"{root}/logs", output).drop("reason"),
        [(path, path.partition("/")[0], False, "J", 2, [error]) for path in failing]
        + [(path, path.partition("/")[0], True, None, None, None) for path in corrupt],
    )


def test_raw_audit_does_not_shuffle_valid_line_text(installation):
    days = DayRange.of("2024-02-01")
    assert not {"line", "lines"} & get_shuffled_columns(installation.read_usage(days))
    findings_df = audits.compute_usage_findings(installation, Installation(), days)
    assert_same_rows(
        findings_df.dropna(subset=["file_date", "record"]).select("record"),
        [("short",)],
    )


def test_triage_does_not_open_stale_logs(installation, output):
    installation.read_listing("logs")
    Path(installation.root, "logs/failing/1.xml").unlink()
    findings_df = audits.run_job_triage(
        installation, AuditRun(output, "raw", NOW + timedelta(hours=1))
    ).findings
    assert_same_rows(
        findings_df.filter("job_id = 'failing'").select("kind"), [("stale_log",)]
    )


def test_jdbc_partition_bounds_cover_only_loads_in_requested_periods(
    spark, source_of, monkeypatch
):
    """No database is needed: Spark's JDBC reader is stubbed to record its options and return a DataFrame."""
    loads = [
        {"load_tracking_uid": load, "year": 2024, "period": load // 100}
        for load in (100, 200, 230, 300)
    ]
    summary_df = source_of(bill_summary=loads).read("bill_summary")
    captured_options = []

    def stub_load(reader):
        query = captured_options[-1].get("query")
        return (
            spark.sql(query.replace("bill_summary", "{rows}"), rows=summary_df)
            if query
            else summary_df
        )

    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", stub_load)
    assert (
        Database(spark, "jdbc:example://db").read_summary([Period(2024, 2)]).count()
        == 2
    )
    assert (captured_options[-1]["lowerBound"], captured_options[-1]["upperBound"]) == (
        200,
        230,
    )


def test_jdbc_read_is_range_partitioned_across_connections(
    spark, data_dirs, monkeypatch
):
    """No database is needed: Spark's JDBC reader is stubbed to record its options and return a DataFrame."""
    idents_df = TableFolder(spark, data_dirs["odd"]).read("detail_idents")
    captured_options = []

    def capture_options(reader, **options):
        captured_options.append(options)
        return reader

    def stub_load(reader):
        if "query" in captured_options[-1]:
            return spark.sql(
                captured_options[-1]["query"].replace("BILLING.TAGS", "{rows}"),
                rows=idents_df,
            )
        return idents_df.toDF(*map(str.upper, idents_df.columns))

    monkeypatch.setattr(DataFrameReader, "options", capture_options)
    monkeypatch.setattr(DataFrameReader, "load", stub_load)
    # The JDBC URL and user are test placeholders.
    database = Database(
        spark,
        "jdbc:example://db",
        {"user": "reader"},
        {"detail_idents": "BILLING.TAGS"},
        connections=4,
    )
    result_df = database.read("detail_idents")
    assert result_df.columns == idents_df.columns
    assert_same_rows(result_df, idents_df)
    partition_options = {
        "partitionColumn": "detail_uid",
        "lowerBound": 10,
        "upperBound": 44,
        "numPartitions": 4,
    }
    assert (
        captured_options[-1].items()
        >= (partition_options | {"dbtable": "BILLING.TAGS", "user": "reader"}).items()
    )
    with pytest.raises(MissingInput):
        database.read("job_logs")
