"""Time arithmetic on timezone-naive UTC timestamps.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, where the hour skipped
by daylight saving does not exist. The arithmetic here stays in ``timestamp_ntz``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(ts: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or its ISO string."""
    return lit(str(ts)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return fractional minutes from ``start`` to ``end``."""
    return seconds_between(start, end) / 60


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(ts))


def from_utc(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return timestamp_seconds((ts - timestamp_ntz_literal(EPOCH)).cast("decimal(18,6)"))


def in_utc(ts: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + unix_micros(ts) * expr(
        "INTERVAL 1 MICROSECOND"
    )
