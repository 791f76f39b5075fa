"""Gold: daily route performance and hourly volume.

Every metric in Gold and its downstream summaries derives from a few additive per-flight counters.
Any grain is therefore a single pre-aggregated sum, finer grains roll up to coarser ones, and a
corrected flight can be retracted by subtracting its previous contribution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, isnotnull, lit, when

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.flights import (
    flight_date,
    is_cancelled,
    is_delayed,
    is_operated,
    route_label,
)
from tarmac.functions.stats import (
    to_fixed_point,
    window_moments,
    safe_divide,
    sum_columns,
    z_score,
)
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY, ROUTE_HOUR_KEY

COUNTERS = (
    "scheduled_flights",
    "operated_flights",
    "cancelled_flights",
    "on_time_flights",
    "delayed_flights",
    "delay_minutes",
    "passengers",
    "flights_with_passengers",
)

DAILY_COLUMNS = (
    *ROUTE_DAY_KEY,
    "scheduled_flights",
    "operated_flights",
    "cancelled_flights",
    "passenger_count",
    "avg_delay_min",
    "on_time_flights",
    "route",
    "on_time_pct",
    "cancellation_rate",
    "delay_z_score",
    "delay_anomaly_flag",
)
HOURLY_COLUMNS = (
    *ROUTE_HOUR_KEY,
    "scheduled_flights",
    "passenger_throughput",
    "delayed_flights",
    "route",
)

# Decimal places used to round Gold metrics.
DELAY_DECIMALS = 2
SCORE_DECIMALS = 3
SHARE_DECIMALS = 4


def with_counters(
    flights_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add each flight's date, scheduled hour and contribution to each of the ``COUNTERS``."""
    operated = is_operated()
    delayed = is_delayed(limits.on_time_delay_threshold_minutes)
    return flights_df.withColumns(
        {
            "flight_date": flight_date(),
            "scheduled_dep_hour": hour("scheduled_dep_ts"),
            "scheduled_flights": lit(1),
            "operated_flights": operated.cast("int"),
            "cancelled_flights": is_cancelled().cast("int"),
            "on_time_flights": (operated & ~delayed).cast("int"),
            "delayed_flights": delayed.cast("int"),
            "delay_minutes": when(operated, col("delay_min")).otherwise(0),
            "passengers": coalesce("pax_count", lit(0)),
            "flights_with_passengers": isnotnull("pax_count").cast("int"),
        }
    )


def roll_up(counters_df: DataFrame, *grain: str) -> DataFrame:
    """Sum per-flight or pre-aggregated counters to one row per ``grain``."""
    return counters_df.groupBy(*grain).agg(*sum_columns(*COUNTERS))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``flight_date``, which represent flights without a scheduled time."""
    return df.filter(isnotnull("flight_date"))


def has_flights() -> Column:
    """Return false for a row whose flights have all been retracted by corrections."""
    return col("scheduled_flights") > 0


def mean_delay() -> Column:
    """Return the unrounded mean delay of operated flights, or null if none operated."""
    return safe_divide("delay_minutes", "operated_flights")


def on_time_rate() -> Column:
    """Return the unrounded on-time rate of operated flights, or null if none operated."""
    return safe_divide("on_time_flights", "operated_flights")


def cancellation_rate() -> Column:
    """Return the unrounded cancellation rate, or null if no flights were scheduled."""
    return safe_divide("cancelled_flights", "scheduled_flights")


def known_passengers() -> Column:
    """Return the passenger count, or null if none of the row's flights reported one."""
    return when(col("flights_with_passengers") > 0, col("passengers"))


def delay_score(average_delay: Column) -> Column:
    """Return the z-score of a day's rounded average delay within its route, or 0 if undefined.

    Each window partition holds one row per date, regardless of the route's flight volume.
    """
    scaled_delay = to_fixed_point(average_delay, DELAY_DECIMALS)
    score = z_score(
        scaled_delay, *window_moments(scaled_delay, Window.partitionBy(*ROUTE_KEY))
    )
    return coalesce(F.round(score, SCORE_DECIMALS), lit(0.0))


def is_anomalous(score: Column | str, limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Return true if the absolute z-score is at or above the threshold."""
    return F.abs(score) >= limits.z_score_threshold


def route_days(
    counters_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate to one row per date and route, with the counters and all ``DAILY_COLUMNS``."""
    return with_daily_measures(roll_up(counters_df, *ROUTE_DAY_KEY), limits)


def with_daily_measures(
    days: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Derive daily metrics from counters summed by date and route. Needs all dates of each route."""
    metrics = {
        "passenger_count": known_passengers(),
        "avg_delay_min": F.round(mean_delay(), DELAY_DECIMALS),
        "route": route_label(),
        "on_time_pct": F.round(on_time_rate(), SHARE_DECIMALS),
        "cancellation_rate": F.round(cancellation_rate(), SHARE_DECIMALS),
    }
    return (
        days.withColumns(metrics)
        .withColumn("delay_z_score", delay_score(col("avg_delay_min")))
        .withColumn("delay_anomaly_flag", is_anomalous("delay_z_score", limits))
    )


def aggregate_route_hours(counters_df: DataFrame) -> DataFrame:
    """Aggregate by date, hour and route, with the counters and all ``HOURLY_COLUMNS``."""
    return with_hourly_measures(roll_up(counters_df, *ROUTE_HOUR_KEY))


def with_hourly_measures(hours: DataFrame) -> DataFrame:
    """Derive hourly metrics from counters summed by date, hour and route."""
    return hours.withColumns(
        {"passenger_throughput": known_passengers(), "route": route_label()}
    )


def daily_route_performance(
    flights_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the daily Gold table. Flights with no scheduled time share a null date per route."""
    return route_days(with_counters(flights_df, limits), limits).select(*DAILY_COLUMNS)


def hourly_volume(
    flights_df: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the hourly Gold table. Flights with no scheduled time share a null hour per route."""
    return aggregate_route_hours(with_counters(flights_df, limits)).select(
        *HOURLY_COLUMNS
    )
