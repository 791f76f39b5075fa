"""Sessionize cancellations and long delays into disruption sessions per departure airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from tarmac.functions.clock import hour_start
from tarmac.functions.flights import LONG_DELAY_MINUTES, is_cancelled, is_delayed
from tarmac.functions.stats import total

SESSION_KEY = ("origin", "first_dep_ts")
SESSION_METRICS = ("flights", "cancelled_flights", "passengers")


def build_partial_sessions(flights: DataFrame) -> DataFrame:
    """Aggregate disrupted flights into one partial session per airport and clock hour.

    Flights in the same hour are always within the one-hour session gap, so they can be
    pre-aggregated. This limits even a hub airport to one row per hour.
    """
    is_disrupted = is_cancelled() | is_delayed(LONG_DELAY_MINUTES)
    disrupted = flights.filter(is_disrupted & isnotnull("scheduled_dep_ts"))
    by_hour = disrupted.groupBy(
        "origin", hour_start(col("scheduled_dep_ts")).alias("hour")
    )
    return by_hour.agg(
        F.min("scheduled_dep_ts").alias("first_dep_ts"),
        F.max("scheduled_dep_ts").alias("last_dep_ts"),
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        total("pax_count").alias("passengers"),
    ).drop("hour")


def compute_session_upserts(
    partial_sessions: DataFrame, stored_sessions: DataFrame | None = None
) -> DataFrame:
    """Merge new partial sessions with each other and with stored sessions at most an hour apart.

    Returns the rows to upsert by ``SESSION_KEY``. A stored session merged into an earlier one is
    returned with 0 ``flights``. Sessions over an hour outside the new time range are unaffected.
    """
    candidates = partial_sessions.withColumn("is_stored", lit(False))
    if stored_sessions is not None:
        candidates = candidates.unionByName(
            _filter_adjacent_sessions(stored_sessions, partial_sessions).withColumn(
                "is_stored", lit(True)
            )
        )

    origin_window = Window.partitionBy("origin").orderBy("first_dep_ts", "is_stored")
    previous_max_end = F.max("last_dep_ts").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("first_dep_ts") > previous_max_end + _max_gap(), lit(True)
    )
    session_window = Window.partitionBy("origin", "session")
    sessionized = (
        candidates.withColumn("opens", is_session_start)
        .withColumn("session", count_if("opens").over(origin_window))
        .withColumn("last_dep_ts", F.max("last_dep_ts").over(session_window))
        .withColumns(
            {
                name: when(col("opens"), F.sum(name).over(session_window))
                for name in SESSION_METRICS
            }
        )
    )
    updates = sessionized.filter(col("opens") | col("is_stored")).groupBy(*SESSION_KEY)
    return updates.agg(
        F.max("last_dep_ts").alias("last_dep_ts"),
        *(total(name).alias(name) for name in SESSION_METRICS)
    )


def _max_gap() -> Column:
    return expr("INTERVAL 1 HOUR")


def _filter_adjacent_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    time_ranges = partial_sessions.groupBy(col("origin").alias("airport")).agg(
        (F.min("first_dep_ts") - _max_gap()).alias("span_start"),
        (F.max("last_dep_ts") + _max_gap()).alias("span_end"),
    )
    overlap_condition = [
        col("origin") == col("airport"),
        col("last_dep_ts") >= col("span_start"),
        col("first_dep_ts") <= col("span_end"),
    ]
    return stored_sessions.join(time_ranges, overlap_condition, "semi")
