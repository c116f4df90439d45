"""Date and time arguments for jobs. Jobs never read the system clock; the caller passes the current time in UTC."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from meterworks.errors import InvalidArgument

ONE_DAY = timedelta(days=1)
ONE_HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

# Keywords accepted in place of a month number in audit requests, and the hour modes of the usage audit.
PREVIOUS_MONTH, CURRENT_MONTH = "PREMON", "CURMON"
MONTH_NUMBERS = tuple(f"{month:02d}" for month in range(1, 13))
CURRENT_HOUR = "current_hour"
UP_TO_NOW = "up_to_now"
ALL_DAY = "all_day"
HOUR_MODES = (CURRENT_HOUR, UP_TO_NOW, ALL_DAY)


def make_day(year: int, month: int, day: int) -> date:
    try:
        return date(year, month, day)
    except ValueError as error:
        raise InvalidArgument(
            f"year {year}, month {month}, day {day} is not a real date"
        ) from error


def parse_day(day: date | str) -> date:
    """Convert a date, a datetime, or a yyyyMMdd or yyyy-MM-dd string to a date."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    parts = re.fullmatch(r"([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})", day)
    if not parts:
        raise InvalidArgument(
            f"{day!r} is not a date written as yyyyMMdd or yyyy-MM-dd"
        )
    return make_day(int(parts[1]), int(parts[3]), int(parts[4]))


def format_compact_day(day: date) -> str:
    """Format a date as yyyyMMdd, the format used in daily file names."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise InvalidArgument(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> "DayRange":
        return cls(parse_day(first), parse_day(last or first))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self):
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first} to {self.last}"
        )


@dataclass(frozen=True, order=True)
class Period:
    """A billing period: one calendar month."""

    year: int
    month: int

    @classmethod
    def containing(cls, day: date) -> "Period":
        return cls(day.year, day.month)

    @classmethod
    def before(cls, day: date) -> "Period":
        """Return the previous month, which is the period closed by a run on `day`."""
        return cls.containing(day.replace(day=1) - ONE_DAY)

    @property
    def days(self) -> DayRange:
        first = make_day(self.year, self.month, 1)
        return DayRange(
            first, first.replace(day=calendar.monthrange(self.year, self.month)[1])
        )

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of epoch hours (hours since 1970-01-01 00:00) from `first` to `last`."""

    first: int
    last: int

    @classmethod
    def of(cls, first: datetime, last: datetime) -> "HourRange":
        """Create a range from the hour containing `first` through the hour containing `last`."""
        if first > last:
            raise InvalidArgument(
                f"the first hour {first} is after the last hour {last}"
            )
        return cls((first - EPOCH) // ONE_HOUR, (last - EPOCH) // ONE_HOUR)

    @property
    def days(self) -> DayRange:
        return DayRange.of(EPOCH + self.first * ONE_HOUR, EPOCH + self.last * ONE_HOUR)


def resolve_requested_days(
    today: date, month: str, year: int | None = None, day: int | None = None
) -> DayRange:
    """Resolve a delivery audit's date range: a day, a month, last month, or this month through yesterday."""
    if month == PREVIOUS_MONTH:
        period = Period.before(today)
    elif month == CURRENT_MONTH:
        period = Period.containing(today)
    elif month not in MONTH_NUMBERS:
        raise InvalidArgument(
            f"the month must be 01 to 12, {PREVIOUS_MONTH} or {CURRENT_MONTH}, not {month!r}"
        )
    elif year is None:
        raise InvalidArgument("a numbered month needs a year")
    else:
        period = Period(year, int(month))

    if day is not None:
        return DayRange.of(make_day(period.year, period.month, day))
    if month == CURRENT_MONTH:
        yesterday = today - ONE_DAY
        return DayRange(yesterday.replace(day=1), yesterday)
    return period.days


def get_expected_hours(mode: str, now: datetime) -> range:
    """Return the hours of the day in which the usage audit expects records."""
    hours_by_mode = {
        CURRENT_HOUR: range(now.hour, now.hour + 1),
        UP_TO_NOW: range(now.hour + 1),
        ALL_DAY: range(24),
    }
    if mode not in hours_by_mode:
        raise InvalidArgument(
            f"the hour mode must be one of {', '.join(HOUR_MODES)}, not {mode!r}"
        )
    return hours_by_mode[mode]
