"""Flight-operations business rules, as column expressions over typed flight records."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from tarmac.functions.parsing import is_non_empty

# Expected status values in a flight report.
ON_TIME = "ON_TIME"
DELAYED = "DELAYED"
CANCELLED = "CANCELLED"

# A flight is on time up to the first threshold, and severely delayed beyond the second.
ON_TIME_MINUTES = 15
LONG_DELAY_MINUTES = 60

# How long after the scheduled departure a report is still expected to arrive.
ALLOWED_LATENESS = timedelta(hours=48)

ROUTE_SEPARATOR = " → "


def has_flight_id() -> Column:
    """True if ``flight_id`` is neither null nor empty."""
    return is_non_empty(col("flight_id"))


def has_route() -> Column:
    """True if both ``origin`` and ``dest`` are non-empty."""
    return is_non_empty(col("origin")) & is_non_empty(col("dest"))


def has_required_keys() -> Column:
    """True if the row has all the keys that Silver requires; never null."""
    return has_flight_id() & has_route()


def is_cancelled() -> Column:
    """True for the exact status ``CANCELLED``; never null."""
    return col("status").eqNullSafe(CANCELLED)


def is_operated() -> Column:
    """True for any non-null status other than ``CANCELLED``; never null."""
    return col("status").isNotNull() & (col("status") != CANCELLED)


def is_delayed(on_time_minutes: int | Column = ON_TIME_MINUTES) -> Column:
    """True if the departure delay exceeds the threshold, regardless of status."""
    return col("delay_min") > on_time_minutes


def flight_date() -> Column:
    """Return the scheduled departure date."""
    return col("scheduled_dep_ts").cast("date")


def route_label() -> Column:
    """Format the route for display, such as ``QZH → XQB``."""
    return concat_ws(ROUTE_SEPARATOR, "origin", "dest")


def delay_bucket(on_time_minutes: int = ON_TIME_MINUTES) -> Column:
    """Assign one of five delay buckets. Flights with an unknown status are bucketed by delay."""
    delay = col("delay_min")
    return (
        when(is_cancelled(), "Cancelled")
        .when(delay < 0, "Early")
        .when(delay <= on_time_minutes, f"On time (<={on_time_minutes}m)")
        .when(
            delay <= LONG_DELAY_MINUTES,
            f"Delayed ({on_time_minutes + 1}-{LONG_DELAY_MINUTES}m)",
        )
        .otherwise(f"Delayed ({LONG_DELAY_MINUTES}m+)")
    )
