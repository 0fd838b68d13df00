"""UTC calendar arithmetic, parsing and formatting.

Everything is computed from the epoch offset, so results are the same in any session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    month,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR

# Columns that identify a weekly time slot.
SLOT_COLUMNS = ("dow", "hour", "minute")

_EPOCH_WEEKDAY = 3
_SATURDAY = 5
_ISO_TO_MINUTES = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_LOCAL = _ISO_TO_MINUTES + r"(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return lit(as_utc(moment))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down."""
    return floor(unix_seconds(ts) / (period // SECOND))


def period_ceiling(ts: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded up."""
    return period_index(shift_timestamp(ts, -MICROSECOND), period) + 1


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index.cast("long") * (period // SECOND))


def floor_to(ts: Column | str, period: timedelta) -> Column:
    """Truncate `ts` to the start of its period."""
    return period_start(period_index(ts, period), period)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + offset // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / (SECOND // MICROSECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return period_start(unix_date(day), DAY)


def utc_month(ts: Column | str) -> Column:
    """Return the UTC year and month of `ts` as a yyyyMM integer."""
    day = utc_date(ts)
    return year(day) * 100 + month(day)


def month_number(day: date) -> int:
    """Return the year and month of `day` as a yyyyMM integer, matching `utc_month`."""
    return day.year * 100 + day.month


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`."""
    return pmod(period_index(ts, HOUR), HOURS_PER_DAY).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Return the UTC weekday of `ts`, where Monday is 0."""
    return pmod(period_index(ts, DAY) + _EPOCH_WEEKDAY, WEEK // DAY).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """Return whether `ts` falls on a Saturday or Sunday in UTC."""
    return day_of_week(ts) >= _SATURDAY


def slot_columns(ts: Column | str) -> dict[str, Column]:
    """Return the weekly slot columns for `ts`: weekday, hour and exact minute."""
    minute = pmod(period_index(ts, MINUTE), HOUR // MINUTE).cast("int")
    return dict(zip(SLOT_COLUMNS, (day_of_week(ts), hour_of_day(ts), minute)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to millisecond precision, returning null for invalid input.

    A space may replace the T, seconds are optional, and a missing offset defaults to UTC.
    """
    with_offset = when(text.rlike(_ISO_LOCAL + _ISO_OFFSET + r"\z"), text).when(
        text.rlike(_ISO_LOCAL + r"\z"), concat(text, lit("Z"))
    )
    with_seconds = regexp_replace(with_offset, _ISO_TO_MINUTES + "(?!:)", "$0:00")
    return timestamp_millis(unix_millis(with_seconds.try_cast("timestamp")))


def build_iso_timestamp(day: Column, time_of_day: Column) -> Column:
    """Build an ISO-8601 string from a date string and an HH:mm string, both in UTC."""
    text = concat(day, lit("T"), time_of_day, lit(":00Z"))
    return when(length(time_of_day) == len("HH:mm"), text)


def format_time_of_day(ts: Column | str) -> Column:
    """Format the UTC time of day of `ts` as HH:mm:ss.

    Avoids `date_format`, which uses the session time zone, where DST gaps skip some local times.
    """
    elapsed = lit(SECOND) * pmod(unix_seconds(ts), DAY // SECOND)
    return substring(
        (lit("1970-01-01").cast("timestamp_ntz") + elapsed).cast("string"), -8, 8
    )


def format_iso(ts: Column | str) -> Column:
    """Format `ts` as ISO-8601 with a +00:00 offset, including six-digit microseconds if nonzero."""
    micros = pmod(unix_micros(ts), SECOND // MICROSECOND)
    fraction = when(micros > 0, format_string(".%06d", micros)).otherwise("")
    day = utc_date(ts).cast("string")
    return concat(day, lit("T"), format_time_of_day(ts), fraction, lit("+00:00"))
