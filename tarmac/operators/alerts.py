"""Rank, group and drill down into alerts, the flagged rows of the daily Gold table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    max_by,
    row_number,
    signum,
    struct,
    unix_date,
    when,
)

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.flights import flight_date, is_operated
from tarmac.functions.stats import safe_divide, sum_columns, total
from tarmac.operators import gold
from tarmac.operators.joins import join_null_safe
from tarmac.operators.ordering import top_n, top_n_per_group, with_rank
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY
from tarmac.sources.scratch import materialize

ALERT_COLUMNS = (
    "route",
    "avg_delay_min",
    "delay_z_score",
    "cancellation_rate",
    "scheduled_flights",
)


def filter_anomalies(daily: DataFrame) -> DataFrame:
    """Return the anomalous route-days, whether unusually early or unusually late."""
    return daily.filter("delay_anomaly_flag")


def alert_sort_order() -> list[Column]:
    """Return the sort expressions that define a total order over alerts."""
    return [
        F.abs("delay_z_score").desc(),
        asc_nulls_last("flight_date"),
        asc("route"),
        asc("origin"),
    ]


def ranked_alerts(daily: DataFrame) -> DataFrame:
    """Return every alert with its ``alert_rank``."""
    alerts = filter_anomalies(daily).select(*ROUTE_DAY_KEY, *ALERT_COLUMNS)
    return with_rank(alerts, alert_sort_order(), "alert_rank")


def top_alerts(daily: DataFrame, count: int = 12) -> DataFrame:
    """Return the ``count`` most extreme alerts without ranking the rest."""
    alerts = filter_anomalies(daily).select(*ROUTE_DAY_KEY, *ALERT_COLUMNS)
    return top_n(alerts, alert_sort_order(), count, "alert_rank")


def top_alerts_per_route(daily: DataFrame, count: int = 4) -> DataFrame:
    """Return each route's most extreme alerts and its total alert count."""
    flagged_days = F.count("*").over(Window.partitionBy(*ROUTE_KEY))
    alerts = filter_anomalies(daily).withColumn("flagged_days", flagged_days)
    return top_n_per_group(alerts, ROUTE_KEY, alert_sort_order(), count).select(
        *ROUTE_KEY,
        "position",
        "flight_date",
        "avg_delay_min",
        "delay_z_score",
        "flagged_days",
    )


def top_contributing_flights(
    daily: DataFrame, flights: DataFrame, count: int = 3
) -> DataFrame:
    """Return each alert's operated flights with the most extreme delays in the anomaly's direction.

    The alerts are materialized first so that Spark knows their size and, if they are small enough
    to broadcast, filters the flights without a shuffle.
    """
    alerts = filter_anomalies(daily).select(
        *ROUTE_DAY_KEY, "delay_z_score", "operated_flights"
    )
    operated = flights.filter(is_operated()).withColumn("flight_date", flight_date())
    alert_flights = join_null_safe(
        operated, materialize(alerts, "alerts"), ROUTE_DAY_KEY
    )
    order = [(signum("delay_z_score") * col("delay_min")).desc(), asc("flight_id")]
    return top_n_per_group(alert_flights, ROUTE_DAY_KEY, order, count).select(
        "flight_id",
        *ROUTE_DAY_KEY,
        "position",
        "delay_min",
        "pax_count",
        "delay_z_score",
        "operated_flights",
    )


def merge_consecutive_alerts(daily: DataFrame) -> DataFrame:
    """Merge each route's alerts on consecutive calendar days into one row."""
    day = unix_date("flight_date")
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    episode = day - row_number().over(
        Window.partitionBy(*ROUTE_KEY).orderBy("flight_date")
    )
    peak_order = struct(F.abs("delay_z_score"), -day)
    additive_columns = ("scheduled_flights", "cancelled_flights", "passenger_count")
    return (
        gold.drop_undated(filter_anomalies(daily))
        .withColumn("episode", episode)
        .groupBy(*ROUTE_KEY, "episode")
        .agg(
            F.min("flight_date").alias("start_date"),
            F.max("flight_date").alias("end_date"),
            F.count("*").alias("days"),
            *(total(name).alias(name) for name in additive_columns),
            max_by("flight_date", peak_order).alias("peak_date"),
            max_by("delay_z_score", peak_order).alias("peak_z_score"),
        )
        .drop("episode")
    )


def detect_alert_changes(
    previous: DataFrame, changes: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerts raised or cleared by adding ``changes`` to the ``previous`` counters.

    The old and new states of the affected routes are aggregated and scored together. A route-day
    with no flights in one state has null metrics there and is treated as not flagged.
    """
    changes = materialize(gold.roll_up(changes, *ROUTE_DAY_KEY), "counter-changes")
    previous = gold.roll_up(previous, *ROUTE_DAY_KEY).join(
        changes.select(*ROUTE_KEY), list(ROUTE_KEY), "semi"
    )
    counters = ("scheduled_flights", "operated_flights", "delay_minutes")
    old_exprs, new_exprs = (
        [f"{name} AS {state}_{name}" for name in counters] for state in ("old", "new")
    )
    combined = previous.selectExpr(*ROUTE_DAY_KEY, *old_exprs, *new_exprs).unionByName(
        changes.selectExpr(*ROUTE_DAY_KEY, *new_exprs), allowMissingColumns=True
    )
    route_days = combined.groupBy(*ROUTE_DAY_KEY).agg(
        *sum_columns(*combined.drop(*ROUTE_DAY_KEY).columns)
    )

    metrics = []
    for state in ("old", "new"):
        mean = safe_divide(f"{state}_delay_minutes", f"{state}_operated_flights")
        avg_delay = F.round(mean, gold.DELAY_DECIMALS)
        score = when(col(f"{state}_scheduled_flights") > 0, gold.delay_score(avg_delay))
        metrics += [
            avg_delay.alias(f"{state}_avg_delay_min"),
            score.alias(f"{state}_z_score"),
        ]
    scored = route_days.select(*ROUTE_DAY_KEY, *metrics)

    was_flagged = gold.is_anomalous("old_z_score", limits).eqNullSafe(True)
    is_flagged = gold.is_anomalous("new_z_score", limits).eqNullSafe(True)
    change_type = when(is_flagged, "raised").otherwise("cleared").alias("change_type")
    return scored.filter(was_flagged != is_flagged).select(
        *ROUTE_DAY_KEY, change_type, *scored.drop(*ROUTE_DAY_KEY).columns
    )
