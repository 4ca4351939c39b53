"""Time bucketing and date part extraction. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column
from polyloom.functions.numeric import floor_div

Duration = timedelta | str
TimestampLike = datetime | str

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# A Monday, so that weekly buckets start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)
# Make Spark's text formats write UTC timestamps with microsecond rather than millisecond precision.
TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_SECONDS_PER_DAY = 86_400
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_CALENDAR_WIDTH = re.compile(r"(\d+)\s*(month|quarter|year)s?")


def moment(value: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(value: Duration) -> timedelta:
    """Parse a fixed duration from a timedelta or a string such as "10 minutes"."""
    return pd.Timedelta(value).to_pytimedelta()


def to_micros(value: Duration) -> int:
    """Convert a duration to microseconds."""
    return duration(value) // timedelta(microseconds=1)


def floor_timestamp(value: TimestampLike, width: Duration) -> datetime:
    """Round a timestamp down to the start of its bucket, consistent with `time_bucket`."""
    return moment(value) - (moment(value) - BUCKET_ORIGIN) % duration(width)


def bucket_number(ts: ColumnOrName, width: Duration) -> Column:
    """Return the index of the fixed-width bucket containing `ts`."""
    return floor_div(
        F.unix_micros(ts) - to_micros(BUCKET_ORIGIN - EPOCH), to_micros(width)
    )


def bucket_start(bucket_index: ColumnOrName, width: Duration) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_micros(
        as_column(bucket_index) * to_micros(width) + to_micros(BUCKET_ORIGIN - EPOCH)
    )


def time_bucket(ts: ColumnOrName, width: Duration) -> Column:
    """Return the start of the bucket containing `ts`, for a fixed width or a number of months, quarters or years."""
    calendar_match = (
        _CALENDAR_WIDTH.fullmatch(width) if isinstance(width, str) else None
    )
    if calendar_match is None:
        return bucket_start(bucket_number(ts, width), width)
    width_months = int(calendar_match[1]) * _MONTHS_PER_UNIT[calendar_match[2]]
    date = utc_date(ts)
    elapsed_months = (F.year(date) - BUCKET_ORIGIN.year) * 12 + F.month(date) - 1
    start_date = F.add_months(
        F.lit(BUCKET_ORIGIN.date().replace(day=1)),
        elapsed_months - F.pmod(elapsed_months, F.lit(width_months)),
    )
    return F.timestamp_seconds(F.unix_date(start_date).cast("long") * _SECONDS_PER_DAY)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def date_parts(ts: ColumnOrName) -> Column:
    """Return a struct of UTC date parts for grouping and partitioning reports."""
    date = utc_date(ts)
    year_month = F.year(date) * 100 + F.month(date)
    return F.struct(
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        (F.weekday(date) + 1).alias("weekday"),
        utc_hour(ts).alias("hour"),
        year_month.alias("yyyymm"),
        (year_month * 100 + F.dayofmonth(date)).alias("yyyymmdd"),
    )


def shift_timestamp(ts: ColumnOrName, offset: Duration) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a column of seconds to a timestamp; return null if either is null."""
    return F.timestamp_micros(
        F.unix_micros(ts) + as_column(seconds).cast("long") * 1_000_000
    )


def days_until(ts: ColumnOrName, as_of: TimestampLike) -> Column:
    """Return the number of UTC calendar days from `ts` to `as_of`."""
    return F.datediff(F.lit(moment(as_of).date()), utc_date(ts))


def in_period(
    ts: ColumnOrName, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Return true if `ts` is in [start, end). A bound of None leaves that side unbounded."""
    ts = as_column(ts)
    condition = ts.isNotNull()
    if start is not None:
        condition &= ts >= moment(start)
    if end is not None:
        condition &= ts < moment(end)
    return condition


def is_recent(ts: ColumnOrName, lookback: Duration, as_of: TimestampLike) -> Column:
    """Return true if `ts` is in the trailing window (as_of - lookback, as_of]."""
    ts = as_column(ts)
    return (ts > moment(as_of) - duration(lookback)) & (ts <= moment(as_of))
