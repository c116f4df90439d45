from datetime import date, datetime

import pytest

from meterworks.errors import InvalidArgument
from meterworks.periods import (
    DayRange,
    Period,
    get_expected_hours,
    parse_day,
    resolve_requested_days,
)
from meterworks.queries.requests import delivery_request_days
from tests.brute_force import group_by
from tests.support import read_rows


def test_period_before_returns_previous_month():
    assert Period.before(date(2018, 3, 1)) == Period(2018, 2)
    assert Period.before(date(2019, 1, 31)) == Period(2018, 12)


@pytest.mark.parametrize(
    ("today", "arguments", "first", "last"),
    [
        ("2024-03-10", ("CURMON",), "2024-03-01", "2024-03-09"),
        ("2024-03-01", ("CURMON",), "2024-02-01", "2024-02-29"),
        ("2024-03-01", ("CURMON", None, 31), "2024-03-31", "2024-03-31"),
        ("2024-01-05", ("PREMON", 1999), "2023-12-01", "2023-12-31"),
        ("2024-01-05", ("02", 2023), "2023-02-01", "2023-02-28"),
    ],
)
def test_resolve_requested_days(today, arguments, first, last):
    assert resolve_requested_days(parse_day(today), *arguments) == DayRange.of(
        first, last
    )


@pytest.mark.parametrize(
    "text", ["20180231", "20183112", "01/01/2018", "2018-0101", "20180101 ", ""]
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(InvalidArgument):
        parse_day(text)


def test_expected_hours_per_mode():
    now = datetime(2024, 1, 1, 2, 40)
    assert [
        len(get_expected_hours(mode, now))
        for mode in ("current_hour", "up_to_now", "all_day")
    ] == [1, 3, 24]
    with pytest.raises(InvalidArgument):
        get_expected_hours("always", now)


def test_delivery_request_days_matches_resolve_requested_days(spark, data_dirs):
    rows_by_request = group_by(
        delivery_request_days(spark, data_dirs["odd"]).collect(),
        lambda row: row.request_id,
    )
    for req in (
        req
        for req in read_rows(data_dirs["odd"], "run_requests")
        if req.tool == "delivery_audit"
    ):
        try:
            days = set(
                resolve_requested_days(
                    req.requested_at.date(), req.month_arg, req.year_arg, req.day_arg
                )
            )
        except InvalidArgument:
            days = {None}
        assert {row.audit_date for row in rows_by_request[req.request_id]} == days
