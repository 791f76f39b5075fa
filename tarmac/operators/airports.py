"""Airport-level metrics. Flights are always pre-aggregated before the shuffle to avoid hub skew."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.clock import timestamp_ntz_literal, minutes_between
from tarmac.functions.flights import delay_bucket, is_delayed, is_operated
from tarmac.functions.stats import safe_divide, total
from tarmac.operators import gold


def daily_performance(daily: DataFrame) -> DataFrame:
    """Compute outbound and inbound traffic, punctuality and anomaly counts per airport and date."""
    unpivoted = gold.drop_undated(daily).selectExpr(
        "*", "stack(2, origin, 'outbound', dest, 'inbound') AS (airport, direction)"
    )
    flights, rates, anomalies = [], [], []
    for direction in ("outbound", "inbound"):
        matches_direction = col("direction") == direction
        scheduled, on_time, operated = (
            total(when(matches_direction, col(name)))
            for name in ("scheduled_flights", "on_time_flights", "operated_flights")
        )
        anomaly_count = count_if(matches_direction & col("delay_anomaly_flag"))
        flights.append(scheduled.alias(f"{direction}_flights"))
        rates.append(safe_divide(on_time, operated).alias(f"{direction}_on_time_pct"))
        anomalies.append(anomaly_count.alias(f"{direction}_anomalies"))
    passengers = total("passenger_count").alias("passengers")
    return unpivoted.groupBy("airport", "flight_date").agg(
        *flights, *rates, passengers, *anomalies
    )


def peak_hours(counters: DataFrame) -> DataFrame:
    """Find the departure hour with the most passengers per airport and date (earliest on ties)."""
    hourly = gold.roll_up(
        gold.drop_undated(counters), "origin", "flight_date", "scheduled_dep_hour"
    )
    hour = col("scheduled_dep_hour")
    peak = F.max(
        struct("passengers", -hour, hour, "scheduled_flights", "delayed_flights")
    )
    daily = hourly.groupBy("origin", "flight_date").agg(
        peak.alias("peak"), F.sum("passengers").alias("day_passengers")
    )
    share = when(
        col("day_passengers") > 0, safe_divide("peak.passengers", "day_passengers")
    )
    return daily.select(
        "origin",
        "flight_date",
        col("peak.scheduled_dep_hour").alias("peak_hour"),
        col("peak.passengers").alias("peak_passengers"),
        col("peak.scheduled_flights").alias("peak_flights"),
        col("peak.delayed_flights").alias("peak_delayed_flights"),
        "day_passengers",
        share.alias("peak_share"),
    )


def delay_distribution(
    flights: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count flights and passengers per origin and delay bucket, with each bucket's flight share."""
    bucket = delay_bucket(limits.on_time_delay_threshold_minutes).alias("delay_bucket")
    bucket_counts = flights.groupBy("origin", bucket).agg(
        count("*").alias("flights"), total("pax_count").alias("passengers")
    )
    origin_total = F.sum("flights").over(Window.partitionBy("origin"))
    return bucket_counts.withColumn("share", safe_divide("flights", origin_total))


def freshness(
    flights: DataFrame, now: datetime, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check data freshness per departure airport to find stations that stopped reporting."""
    origins = flights.groupBy("origin").agg(
        count("*").alias("flights"), F.max("silver_loaded_at").alias("latest_loaded_at")
    )
    age = minutes_between(col("latest_loaded_at"), timestamp_ntz_literal(now))
    return origins.withColumns(
        {"freshness_minutes": age, "passed": age < limits.max_gold_freshness_minutes}
    )


def punctuality_by_config(flights: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute punctuality per departure airport under each valid config's on-time threshold.

    Flights are first aggregated into a delay histogram. Every airport needs a row per threshold, so
    the histogram is cross joined with the distinct thresholds and the metrics joined to the configs.
    """
    threshold = col("on_time_delay_threshold_minutes").alias("limit_minutes")
    config_thresholds = configs.filter("valid").select("config_id", threshold)
    histogram = flights.groupBy("origin", "delay_min").agg(
        count("*").alias("flights"), count_if(is_operated()).alias("operated")
    )
    delayed = is_delayed(col("limit_minutes"))
    on_time = total(when(~delayed, col("operated")))
    joined = histogram.crossJoin(config_thresholds.select("limit_minutes").distinct())
    metrics = joined.groupBy("origin", "limit_minutes").agg(
        F.sum("operated").alias("operated_flights"),
        on_time.alias("on_time_flights"),
        safe_divide(on_time, F.sum("operated")).alias("on_time_pct"),
        total(when(delayed, col("flights"))).alias("delayed_flights"),
    )
    return metrics.join(config_thresholds, "limit_minutes").select(
        "config_id", *metrics.columns
    )
