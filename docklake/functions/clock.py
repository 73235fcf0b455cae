"""Time bucketing and date expressions. All results are independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

LOCAL_ZONE = "America/New_York"

MINUTE = 60
SLOT = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(ts) / period_seconds)


def period_start(index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    index = col(index) if isinstance(index, str) else index
    return timestamp_seconds(index * period_seconds)


def truncate_to_period(ts: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return period_start(period_index(ts, period_seconds), period_seconds)


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def local_date(ts: Column | str, tz: str) -> Column:
    return utc_date(from_utc_timestamp(ts, tz))


def local_hour(ts: Column | str, tz: str) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return pmod(period_index(from_utc_timestamp(ts, tz), HOUR), lit(24)).cast("int")


def local_weekday(ts: Column | str, tz: str) -> Column:
    """Return the local ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(local_date(ts, tz)) + 1


def is_weekend(ts: Column | str, tz: str) -> Column:
    return local_weekday(ts, tz) >= 6


def utc_midnight(day: Column | date) -> Column:
    """Return the start timestamp of a UTC date."""
    return period_start(unix_date(lit(day)).cast("bigint"), DAY)


def local_midnight(day: Column, tz: str) -> Column:
    """Return the start timestamp of a local date."""
    return to_utc_timestamp(utc_midnight(day), tz)


def on_utc_dates(ts_col: str, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on any given UTC date. Includes a range filter for Parquet predicate pushdown."""
    if not dates:
        return lit(False)
    in_range = (col(ts_col) >= utc_midnight(min(dates))) & (
        col(ts_col) < add_seconds(utc_midnight(max(dates)), DAY)
    )
    return in_range & utc_date(ts_col).isin(list(dates))


def in_periods(ts_col: str, indices: Collection[int], period_seconds: int) -> Column:
    """Check whether a timestamp falls in any given period. Uses range filters for Parquet predicate pushdown."""
    indices = set(indices)
    starts, ends = (
        sorted(i for i in indices if i + step not in indices) for step in (-1, 1)
    )
    ranges = (
        f"{ts_col} >= timestamp_seconds({start * period_seconds}) AND {ts_col} < timestamp_seconds({(end + 1) * period_seconds})"
        for start, end in zip(starts, ends)
    )
    return expr(" OR ".join(ranges) or "false")


def is_epoch_near(
    epoch_seconds_col: str, ts_col: str, before: int, after: int
) -> Column:
    """Check whether a feed-reported epoch time is within ``before``/``after`` seconds of a timestamp.

    Returns null for null input. No arithmetic is applied to the reported value, so extreme values cannot overflow.
    """
    reference_seconds = unix_seconds(ts_col)
    return col(epoch_seconds_col).between(
        reference_seconds - before, reference_seconds + after
    )
