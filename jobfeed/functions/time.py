"""Time expressions: UTC wall-clock datetimes, Sunday weeks and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_SECOND = 1_000_000.0


def to_datetime(ts: Column | str) -> Column:
    """An instant (or ISO 8601 text with offset) as its UTC wall-clock datetime.

    Goes through ``timestamp`` so that an offset is applied rather than
    dropped; the session zone must be UTC (see ``jobfeed.session.use_utc``).
    """
    return col_of(ts).cast("timestamp").cast("timestamp_ntz")


def week_start(dt: Column | str) -> Column:
    """The Sunday 00:00 on or before the date of a datetime; null stays null."""
    d = F.to_date(col_of(dt))
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(col_of(later).cast("timestamp")) - F.unix_micros(col_of(earlier).cast("timestamp"))) / F.lit(
        MICROS_PER_HOUR
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(col_of(later).cast("timestamp")) - F.unix_micros(col_of(earlier).cast("timestamp"))) / F.lit(
        MICROS_PER_SECOND
    )
