"""Time helpers based on epoch microseconds, so arithmetic is exact and calendar fields are always UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Sentinel later than any real timestamp, with headroom to avoid arithmetic overflow.
END_OF_TIME = 2**62


def duration_us(seconds: int, setting_name: str) -> int:
    """Convert a duration setting to microseconds, raising ``ValueError`` if it is under one second."""
    if seconds < 1:
        raise ValueError(f"{setting_name} must be at least 1, got {seconds}")
    return int(seconds * SECOND)


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of ``/`` on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to(timestamp_us: Column, interval_us: Column | int) -> Column:
    """Round ``timestamp_us`` down to a multiple of ``interval_us``, including for timestamps before 1970."""
    return timestamp_us - F.pmod(timestamp_us, F.lit(interval_us))


def utc_date(timestamp_us: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(int_div(floor_to(timestamp_us, DAY), DAY).cast("int"))


def hour_of_day(timestamp_us: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return int_div(F.pmod(timestamp_us, F.lit(DAY)), HOUR)


def hour_minute(timestamp_us: Column) -> Column:
    """Format a timestamp as ``HH:mm`` in UTC, truncating seconds."""
    minute = int_div(F.pmod(timestamp_us, F.lit(HOUR)), MINUTE)
    return F.concat_ws(
        ":",
        *(
            F.lpad(part.cast("string"), 2, "0")
            for part in (hour_of_day(timestamp_us), minute)
        ),
    )
