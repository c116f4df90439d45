"""Test queries on small, dirty datasets against hand-computed results. All test data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterworks.queries import catalog
from tests.support import (
    NOW,
    assert_same_rows,
    make_detail_row,
    make_ident_row,
    make_job_log,
    provider_lines,
    make_usage_record,
    make_summary_row,
    make_upload_row,
    make_usage_line,
)

NOVA = "nova_compute"
UPLOADS = "consolidation_nova_compute"
FEED = "s1_NORTH_nova"
SERVER_IDENT_NAMES = [{"ident_number": 1, "ident_name": "SERVER  "}]


def day(day_of_month: int) -> date:
    return date(2024, 2, day_of_month)


def february_timestamp(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 2, day_of_month, hour, minute)


def lines(*texts: str, **fields) -> list[dict]:
    return [
        make_usage_line(text, line_number, **fields)
        for line_number, text in enumerate(texts, start=1)
    ]


def make_hourly_records(*hours: int, **fields) -> list[str]:
    return [make_usage_record(f"{hour:02d}:00:00", **fields) for hour in hours]


@pytest.fixture
def check(spark, source_of):
    def run_and_compare(query_name: str, expected: list[tuple], **tables) -> None:
        assert_same_rows(
            catalog()[query_name](spark, source_of(**tables).folder), expected
        )

    return run_and_compare


def test_exported_accounts_are_invoiced_despite_quotes_and_nulls(check):
    accounts = ['the"lab"', "null tag", "null rate", "staging"]
    summary = [
        make_summary_row(account, "CPU", day(1), "2", "0.5", "1.009")
        for account in accounts
    ]
    summary.append(
        make_summary_row("null rate", "MEM", day(1), "3", "1", "7", rate_value=None)
    )
    details = [
        make_detail_row(uid, 1, account, "CPU", day(1))
        for uid, account in enumerate([*accounts, accounts[0]])
    ]
    idents = [
        make_ident_row(uid, 1, 1, "srv-stg" if uid == 3 else "srv-prd")
        for uid in range(5)
    ]
    idents.append(make_ident_row(1, 1, 1, None))
    cpu_fields = 1, "CPU", 2, Decimal("0.5"), 1
    expected = [
        ('the"lab"', *cpu_fields, 2, "ok"),
        ("null tag", *cpu_fields, 1, "ok"),
        ("null rate", *cpu_fields, 1, "ok"),
    ]
    expected.append(("null rate", 2, "MEM", 3, None, 7, 1, "no_rate"))
    tables = {
        "bill_summary": summary,
        "bill_detail": details,
        "detail_idents": idents,
        "ident_names": SERVER_IDENT_NAMES,
    }
    check("export_invoice_lines", expected, **tables)


def test_lost_usage_keeps_incomplete_gaps_and_excludes_hours_metered_by_another_feed(
    check,
):
    feed_lines = lines(
        *make_hourly_records(0, units="9"),
        *make_hourly_records(0, units="2"),
        *make_hourly_records(5, units="many"),
        *make_hourly_records(8),
        '"cut',
    )
    other_feed_lines = lines(*make_hourly_records(3, units="10"), feed="s2_NORTH_nova")
    expected = [
        ("A1", "CPU", 2 + 1, 2 * 2 + 10, 0.25, 3.5),
        ("A1", None, 2, None, None, None),
    ]
    summary = [
        make_summary_row("A1", "CPU ", day(1), "4", "1", "1"),
        make_summary_row("A1", None, day(1), "1", "1", "1"),
    ]
    check(
        "lost_usage_estimate",
        expected,
        usage_lines=feed_lines + other_feed_lines,
        bill_summary=summary,
    )


def test_recollection_plan_merges_overlapping_requests_and_skips_covered_hours(check):
    ranges = [
        ("202402012130", "202402020030"),
        ("202402020000", "202402020200"),
        ("202402050300", "202402050100"),
    ]
    requests = [
        {
            "request_id": i,
            "tool": "hour_range",
            "requested_at": NOW,
            "feed": FEED,
            "start_text": start,
            "end_text": end,
        }
        for i, (start, end) in enumerate(ranges)
    ]
    expected = [
        (
            FEED,
            february_timestamp(1, 21),
            february_timestamp(1, 21),
            1,
            "202402012100",
            "202402012159",
        ),
        (
            FEED,
            february_timestamp(1, 23),
            february_timestamp(2, 2),
            4,
            "202402012300",
            "202402020259",
        ),
    ]
    check(
        "recollection_plan",
        expected,
        run_requests=requests,
        usage_lines=lines(*make_hourly_records(22), make_usage_record("23:05:00")),
    )


def test_server_days_are_classified_as_matched_unbilled_or_unmetered(check):
    usage = lines(
        make_usage_record(),
        make_usage_record(server="fine"),
        make_usage_record(server=""),
        "short",
    ) + lines(make_usage_record(), day=day(2))
    billed = [("srv-1 ", 1), ("srv-1", 3), ("fine", 1)]
    details = [
        make_detail_row(1, line, "A1", "CPU", day(day_of_month))
        for line, (_, day_of_month) in enumerate(billed)
    ]
    idents = [
        make_ident_row(1, line, 1, server) for line, (server, _) in enumerate(billed)
    ]
    tables = {
        "bill_detail": details * 2,
        "detail_idents": idents,
        "ident_names": SERVER_IDENT_NAMES,
    }
    check(
        "server_billing_gaps", [("srv-1", 1, 1, 1, day(2))], usage_lines=usage, **tables
    )


def test_only_lines_after_the_last_delivery_need_resending(check):
    arrivals = [
        february_timestamp(2, 1),
        february_timestamp(2, 3),
        february_timestamp(2, 4),
        february_timestamp(2, 4),
    ]
    usage = [
        make_usage_line("", line_number, arrived_at=arrived_at)
        for line_number, arrived_at in enumerate(arrivals)
    ]
    uploads = [
        make_upload_row("20240201.txt", "", february_timestamp(2, hour), FEED)
        for hour in (0, 3)
    ] + [make_upload_row("x", "", february_timestamp(2, 9), FEED)]
    expected = [
        (UPLOADS, FEED, day(1), february_timestamp(2, 3), 2, february_timestamp(2, 4))
    ]
    check(
        "files_to_resend",
        expected,
        usage_lines=usage + lines("never sent", day=day(2)),
        upload_files=uploads * 2,
    )


def test_job_is_overdue_relative_to_its_run_cadence(check):
    log_ages_by_job = {
        "fast": [41, 36, 36, 31, 16, 11],
        "hourly": [170, 110, 50, -10],
        "once": [5],
    }
    logs = [
        make_job_log(job, str(i), NOW - timedelta(minutes=age), xml="")
        for job, log_ages in log_ages_by_job.items()
        for i, age in enumerate(log_ages)
    ]
    expected = [
        ("fast", 5, 5, 2, 15, NOW - timedelta(minutes=11), True),
        ("hourly", 60, 3, 0, 60, NOW - timedelta(minutes=50), False),
    ]
    check("job_run_cadence", expected, job_logs=logs)


def test_outages_span_midnight_and_latest_is_ongoing(check):
    usage = lines(
        *make_hourly_records(0, 0), make_usage_record("01:00:01"), 'a,b,c,02:00:00,"cut'
    ) + lines(*make_hourly_records(3), day=day(2))
    expected = [
        (
            NOVA,
            FEED,
            february_timestamp(1, 1),
            february_timestamp(2, 2),
            26,
            "202402010100",
            "202402020259",
            False,
        ),
        (
            NOVA,
            FEED,
            february_timestamp(2, 4),
            NOW.replace(minute=0),
            31 * 24 + 7,
            "202402020400",
            "202403041059",
            True,
        ),
    ]
    check(
        "outage_intervals",
        expected,
        usage_lines=usage,
        provider_lines=provider_lines(FEED, FEED, "VMWARE_cinder"),
    )


def test_gap_account_is_forward_filled_from_preceding_line(check):
    usage = lines(
        make_usage_record(),
        make_usage_record().replace('"A1"', '"A2"'),
        make_usage_record("01:30:00"),
        *make_hourly_records(3),
    )
    usage += lines(*make_hourly_records(0, 5, server=""), day=day(2))
    expected = [
        (
            NOVA,
            FEED,
            "srv-1",
            february_timestamp(1, hour),
            february_timestamp(1, 0),
            february_timestamp(1, 3),
            "A2",
        )
        for hour in (1, 2)
    ]
    check("server_hour_gap_fill", expected, usage_lines=usage)


def test_metered_units_exclude_duplicate_and_incomplete_lines(check):
    usage = lines(
        *make_hourly_records(0, 0, 1, units="2"), make_usage_record(units="1e3")
    )
    usage += lines(make_usage_record(), day=day(2)) + lines(
        make_usage_record(), day=day(4)
    )
    billed = [("A1 ", 1, "5"), ("a1", 3, "2"), (None, 3, "2"), ("A1", 4, "1")]
    expected = [
        (day(1), "A1", "CPU", 4, 5, 1, "differs"),
        (day(2), "A1", "CPU", 1, 0, -1, "not_billed"),
        (day(3), "a1", "CPU", 0, 2, 2, "not_metered"),
    ]
    summary = [
        make_summary_row(account, "CPU", day(day_of_month), units, "1", "1")
        for account, day_of_month, units in billed
    ]
    check("metered_vs_billed", expected, usage_lines=usage, bill_summary=summary)


def test_reconciliation_compares_latest_delivery_as_multiset(check):
    latest_upload = make_upload_row(
        "20240201.txt", "a\r\n\nc\nc", february_timestamp(3), FEED
    )
    uploads = [
        make_upload_row("20240201.txt", "a\na\nb\n\n", february_timestamp(2), FEED),
        latest_upload,
        latest_upload,
    ]
    uploads.append(make_upload_row("20240202.txt", "", february_timestamp(3), FEED))
    expected = [
        (UPLOADS, FEED, day(1), 4, 4, 2, 2),
        (UPLOADS, FEED, day(2), 0, 0, 0, 0),
    ]
    usage = lines("a", "a", "b", "") + lines("never sent", day=day(3))
    check("upload_reconciliation", expected, upload_files=uploads, usage_lines=usage)


def test_redelivery_is_diffed_against_previous_delivery(check):
    contents = ["a\nb\n", "b\r\na", "a\na\n\n"]
    uploads = [
        make_upload_row("any name", content, february_timestamp(day_of_month))
        for day_of_month, content in enumerate(contents, start=1)
    ]
    expected = [
        (UPLOADS, "f1", "any name", february_timestamp(3), line, change)
        for line, change in [("a", 1), ("b", -1), ("", 1)]
    ]
    check("redelivery_changes", expected, upload_files=uploads + uploads[1:])


def test_returning_owner_starts_new_validity_interval(check):
    owners = [(1, "A"), (3, "A "), (4, "C"), (4, "B"), (5, None), (6, "A")]
    details = [
        make_detail_row(1, line, account, "CPU", day(day_of_month))
        for line, (day_of_month, account) in enumerate(owners)
    ]
    idents = [
        make_ident_row(1, line, 1, value)
        for line in range(len(owners))
        for value in ("s", "s ", "")
    ]
    expected = [
        ("s", day(1), "A", day(4), 2),
        ("s", day(4), "B", day(6), 1),
        ("s", day(6), "A", None, 1),
    ]
    check(
        "server_account_history",
        expected,
        bill_detail=details,
        detail_idents=idents,
        ident_names=SERVER_IDENT_NAMES,
    )


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(check):
    summary = [
        make_summary_row(
            account,
            "CPU",
            date(2023, 12, 1) + timedelta(day_offset),
            "1",
            "1",
            str(amount),
        )
        for day_offset in range(92)
        for account, amount in [
            ("up", 2 * day_offset + 1),
            ("down", 90 - day_offset),
            (None, 5),
        ]
    ]
    expected = [
        ("up", 91, 2.0, 1.0, 31 * (2 * 106 + 1.0)),
        ("down", 91, -1.0, 90.0, 0.0),
    ]
    check("account_charge_forecast", expected, bill_summary=summary)


def test_only_hours_far_from_a_trained_baseline_are_anomalies(check):
    march_first = date(2024, 3, 1)
    usage = lines(*make_hourly_records(*range(24)) * 5) + lines(
        *make_hourly_records(0, *[1] * 8, *[2] * 9), "short", day=march_first
    )
    usage += lines(*make_hourly_records(*range(23)), feed="young") + lines(
        *make_hourly_records(*[0] * 50), feed="young", day=march_first
    )
    expected = [
        (NOVA, FEED, datetime(2024, 3, 1, 0), 1, 5.0, -4.0),
        (NOVA, FEED, datetime(2024, 3, 1, 2), 9, 5.0, 4.0),
    ]
    check("feed_volume_anomalies", expected, usage_lines=usage)
