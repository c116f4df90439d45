"""Tests for audit job outputs, reruns, recovery from interruption and invalid input handling."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from meterworks.errors import InvalidArgument, InvalidConfiguration, MissingInput
from meterworks.installation import Installation
from meterworks.periods import DayRange
from meterworks.plans import audits, follow_up
from meterworks.plans.audits import AuditRun
from meterworks.sources import TableFolder
from tests.brute_force import get_finding_kinds
from tests.support import (
    NOW,
    assert_same_rows,
    config_docs,
    get_file_mtimes,
    job_file,
    make_job_log,
    make_listing_rows,
    provider_lines,
    read_text,
    make_usage_record,
    make_upload_row,
    make_usage_line,
)

FEED = "s1_NORTH_nova"
ERROR = '<message type="ERROR" time="t">boom</message>'


@pytest.fixture
def run(output):
    return AuditRun(output, "run-1", NOW, "meter.example")


def make_single_feed_source(source_of, *lines: str):
    return source_of(
        provider_lines=provider_lines(FEED),
        file_listing=make_listing_rows(
            f"collectors/nova_compute/{FEED}/",
            f"collectors/nova_compute/{FEED}/20240304.txt",
        ),
        usage_lines=[
            make_usage_line(line, line_no, day=NOW.date())
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_rerun_overwrites_findings_and_clears_alert(spark, source_of, run):
    invalid_source = make_single_feed_source(
        source_of,
        "",
        'a,b,c,10:00:00,"cut',
        make_usage_record("10:05:00"),
        "a,b,c,09:00:00",
    )
    result = audits.run_usage_audit(invalid_source, run)
    assert_same_rows(
        result.findings.select("kind", "line_no", "start_time"),
        [
            ("malformed_input", 1, None),
            ("malformed_input", 2, None),
            ("missing_metadata", 4, None),
            ("missing_hour", None, "10:00:00"),
        ],
    )
    (alert,) = result.alerts.collect()
    assert (result.status, alert.mail_group, alert.finding_count) == (
        audits.FINDINGS,
        "MCS_checker",
        4,
    )
    assert (
        "malformed_input: 2" in alert.body
        and spark.read.parquet(alert.findings_location).count() == 4
    )

    result = audits.run_usage_audit(
        make_single_feed_source(source_of, make_usage_record("10:00:00")), run
    )
    assert result.status == audits.CLEAN
    assert spark.read.parquet(f"{run.output}/findings").isEmpty()
    assert spark.read.parquet(f"{run.output}/alerts").isEmpty()


def test_empty_file_counts_as_delivered_and_empty_directory_as_feed(source_of, run):
    nova_dir = "upload/consolidation_nova_compute"
    other_dirs = "upload/consolidation_backups/", "upload/consolidation_cinder_volume/"
    entries = [
        *other_dirs,
        f"{nova_dir}/",
        f"{nova_dir}/a/",
        f"{nova_dir}/a/20240229.txt",
        f"{nova_dir}/a/old/",
        f"{nova_dir}/stray",
    ]
    result = audits.run_delivery_audit(
        source_of(file_listing=make_listing_rows(*entries)), run, "PREMON", day=29
    )
    assert result.status == audits.CLEAN
    result = audits.run_delivery_audit(
        source_of(file_listing=make_listing_rows(*entries, f"{nova_dir}/b/")),
        run,
        "02",
        2024,
        29,
    )
    assert_same_rows(result.findings.select("path"), [(f"{nova_dir}/b/20240229.txt",)])
    assert_same_rows(result.alerts.select("mail_group"), [("CSR_checker",)])


def test_invalid_arguments_fail_before_writing(source_of, run):
    source = source_of(
        job_files=[job_file("jobfiles/a.xml")],
        config_docs=config_docs(mail_groups='{"groups": ['),
    )
    with pytest.raises(InvalidArgument):
        audits.run_delivery_audit(source, run, "02", 2023, 29)
    with pytest.raises(InvalidArgument):
        audits.run_usage_audit(source, run, mode="sometimes")
    with pytest.raises(InvalidArgument):
        AuditRun(run.output, "../elsewhere", NOW)
    with pytest.raises(MissingInput, match="jobfiles/b.xml"):
        audits.run_job_triage(source, run, ["jobfiles/a.xml", "jobfiles/b.xml"])
    for job in (
        audits.post_job_failures,
        audits.post_delivery_digests,
        audits.run_all_audits,
    ):
        with pytest.raises(InvalidConfiguration):
            job(source, run)
    assert not Path(run.output).exists()


def test_triage_reports_all_unhealthy_jobs_in_selected_files(source_of, run):
    def seconds_ago(seconds: int) -> datetime:
        return NOW - timedelta(seconds=seconds)

    jobs = dict.fromkeys(
        ["failing", "stale", "broken", "recovered", "unlogged"], "true"
    )
    source = source_of(
        job_files=[
            job_file("jobfiles/a.xml", **jobs, paused="True"),
            job_file("jobfiles/b.xml", other="true"),
        ],
        job_logs=[
            make_job_log("failing", "a", seconds_ago(60)),
            make_job_log("failing", "b", seconds_ago(60), ERROR * 2),
            make_job_log("stale", "a", seconds_ago(61), ERROR),
            make_job_log("broken", "a", seconds_ago(0), xml=""),
            make_job_log("recovered", "b", seconds_ago(30), ERROR),
            make_job_log("recovered", "a", seconds_ago(10)),
        ],
    )
    result = audits.run_job_triage(
        source, run, ["jobfiles/a.xml"], max_age=timedelta(seconds=60)
    )
    expected_alerts = [
        ("job_error", "failing", 2),
        ("stale_log", "stale", 1),
        ("malformed_input", "broken", 1),
    ]
    assert_same_rows(
        result.findings.groupBy("kind", "job_id").count(),
        [*expected_alerts, ("missing_directory", "unlogged", 1)],
    )
    assert_same_rows(
        result.alerts.select("kind", "job_id", "finding_count"), expected_alerts
    )
    failure_alert = result.alerts.filter("kind = 'job_error'").first()
    assert (
        failure_alert.subject
        == "The Failing job failed in the server meter.example at 10:40:00"
    )
    assert (
        failure_alert.body == "Timestamp: t Message: boom\n\rTimestamp: t Message: boom"
    )


def test_audit_uses_installation_config_and_findings_include_details(
    spark, source_of, output
):
    job_file_row = job_file("jobfiles/a.xml", own="true")
    lines = ["a,b,c,d,Zone,Rack", "a,b\n,c,d", '"cut']
    source = source_of(
        provider_lines=[*provider_lines(FEED), {"line_no": 2, "line": ""}],
        usage_lines=[
            make_usage_line(line, line_no) for line_no, line in enumerate(lines)
        ],
        job_files=[
            job_file_row
            | {"xml": job_file_row["xml"].replace("urn:example:jobs", "urn:own")},
            job_file("jobfiles/b.xml", foreign="true"),
            {"path": "jobfiles/c.xml", "xml": "<a></b>"},
        ],
    )
    run = AuditRun(
        output,
        "run",
        NOW,
        installation=Installation("urn:own", ("Zone", "Rack"), ("trial",)),
    )
    findings_df = audits.report_installation(source, run)
    usage_path = f"collectors/nova_compute/{FEED}/20240201.txt"
    details_df = findings_df.filter("kind != 'missing_hour'").select(
        "job_id", "path", "record", "missing_names", "reason"
    )
    assert_same_rows(
        details_df.distinct(),
        [
            (None, "providers", "", None, "bad_json"),
            (None, f"collectors/nova_compute/{FEED}", None, None, None),
            (None, usage_path, "a,b\n,c,d", ["Rack", "Zone"], None),
            (None, usage_path, '"cut', None, "unclosed_quote"),
            (None, "upload/trial", None, None, None),
            (None, "jobfiles/c.xml", None, None, "mismatched tag: line 1, column 5"),
            ("own", None, None, None, None),
        ],
    )
    expected_line = rf"missing_metadata {usage_path} | feed {FEED} | day 2024-02-01 | line 1 | lacks Rack, Zone | record a,b\n,c,d"
    assert expected_line in read_text(run.folder("reports", "usage"))
    alerts = spark.read.parquet(f"{output}/alerts").collect()
    assert len(alerts) == 3 and all(
        run.folder("reports", alert.audit) in alert.body for alert in alerts
    )


def test_restarted_scheduled_run_does_not_duplicate_findings_or_alerts(
    spark, data_dirs, run
):
    tables = TableFolder(spark, data_dirs["odd"])
    audits.run_all_audits(tables, run)
    outbox = spark.read.parquet(f"{run.output}/outbox").collect()
    audits.run_all_audits(tables, run)
    assert_same_rows(spark.read.parquet(f"{run.output}/outbox"), outbox)
    expected = [
        (audit, kind)
        for audit, kinds in get_finding_kinds(data_dirs["odd"]).items()
        for kind in kinds
    ]
    assert_same_rows(
        spark.read.parquet(f"{run.output}/findings").select("audit", "kind"), expected
    )
    assert {(row.audit, row.recipient) for row in outbox} == {
        ("usage", None),
        ("delivery", None),
        ("jobs", "a@corp.example"),
        ("jobs", "b@corp.example"),
    }
    assert all(
        row.sender and row.subject and row.body and row.findings_location
        for row in outbox
    )


def test_failed_audit_does_not_block_other_audit_outputs(spark, source_of, run):
    source = source_of()
    Path(source.folder, "provider_lines.parquet").unlink()
    with pytest.raises(MissingInput):
        audits.run_all_audits(source, run)
    assert Path(run.folder("outbox", "delivery"), "_SUCCESS").exists()
    assert Path(run.folder("outbox", "jobs"), "_SUCCESS").exists()


def test_finding_history_is_append_only_and_recovers_from_interruption(
    spark, source_of, stop_at, output
):
    source = source_of(provider_lines=provider_lines(FEED, "odd"))
    history = follow_up.UsageFindingHistory(spark, output)
    history.record_audit(source, DayRange.of("2024-02-01"), run=1)
    initial_mtimes = get_file_mtimes(output)
    stop_at("findings_history")
    with pytest.raises(InterruptedError):
        history.record_audit(source, DayRange.of("2024-02-01", "2024-02-02"), run=2)
    history.record_audit(source, DayRange.of("2024-02-01", "2024-02-02"), run=3)
    assert initial_mtimes.items() <= get_file_mtimes(output).items()
    assert_same_rows(
        history.read().groupBy("file_date", "first_run").count(),
        [(None, 1, 1), (date(2024, 2, 1), 1, 25), (date(2024, 2, 2), 3, 25)],
    )


def test_missing_file_tracker_opens_updates_and_resolves_idempotently(
    spark, source_of, stop_at, output
):
    first_run_at, second_run_at, third_run_at = (
        datetime(2024, 2, 2, hour) for hour in (1, 2, 3)
    )
    source = source_of(upload_files=[make_upload_row("20240131.txt", "", third_run_at)])
    tracker = follow_up.MissingFileTracker(spark, output)
    tracker.record_audit(source, date(2024, 1, 31), first_run_at)
    stop_at("missing_files")
    with pytest.raises(InterruptedError):
        tracker.record_audit(source, date(2024, 1, 31), second_run_at)
    for run_at in (
        second_run_at,
        second_run_at,
        third_run_at,
        first_run_at,
        third_run_at,
    ):
        tracker.record_audit(source, date(2024, 1, 31), run_at)
    assert_same_rows(
        tracker.read().drop("process", "feed"),
        [
            (date(2024, 1, 31), first_run_at, second_run_at, 2, third_run_at),
            (date(2024, 2, 1), first_run_at, third_run_at, 3, None),
        ],
    )
