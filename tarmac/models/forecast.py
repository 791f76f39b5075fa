"""Forecast daily passengers per departure airport as its level times network weekly seasonality.

Seasonality is pooled over all airports because most have too few flights to estimate it. Both
components are exponentially weighted means with a half-life of ``HALF_LIFE_DAYS``. Days without
flights count as 0; their weight is added in closed form, so they need no rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)

from tarmac.functions.stats import safe_divide
from tarmac.operators import gold
from tarmac.sources.scratch import materialize

HALF_LIFE_DAYS = 28
DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
DAYS_PER_WEEK = 7


def forecast_passengers(
    counters: DataFrame, start: date, days_ahead: int = 14
) -> DataFrame:
    """Forecast from ``start`` on for each origin with an earlier flight, using earlier dates only.

    The result also includes ``actual_passengers``, where the input has them, and the seasonal naive
    baseline ``naive_passengers``, taken from the same weekday in the week before ``start``.
    """
    age = col("age")
    daily = gold.roll_up(gold.drop_undated(counters), "origin", "flight_date").select(
        "origin", (datediff(lit(start), "flight_date") - 1).alias("age"), "passengers"
    )
    daily = materialize(daily.filter(age >= -days_ahead), "daily-passengers")
    history = daily.filter(age >= 0).withColumn(
        "weighted", col("passengers") * DECAY**age
    )
    profile, history_days = _network_weekly_profile(history)

    # Estimate each airport's level from its first flight on, but over at least one half-life.
    span = greatest(F.max(age) + 1, lit(min(HALF_LIFE_DAYS, history_days)))
    expected = sum(
        profile[phase] * _phase_weight(phase, span) for phase in range(DAYS_PER_WEEK)
    )
    level = safe_divide(F.sum("weighted"), expected, empty=0.0)
    levels = history.groupBy("origin").agg(level.alias("level"))

    horizon = levels.withColumn("age", explode(sequence(lit(-days_ahead), lit(-1))))
    actual = daily.filter(age < 0).withColumnRenamed("passengers", "actual")
    naive = daily.filter(age.between(0, DAYS_PER_WEEK - 1)).toDF(
        "origin", "phase", "naive"
    )
    joined = (
        horizon.withColumn("phase", pmod(age, lit(DAYS_PER_WEEK)))
        .join(actual, ["origin", "age"], "left")
        .join(naive, ["origin", "phase"], "left")
    )
    forecast = greatest(col("level") * lit(profile)[col("phase")], lit(0.0))
    return joined.select(
        "origin",
        date_sub(lit(start), age + 1).alias("forecast_date"),
        forecast.alias("forecast_passengers"),
        coalesce("actual", lit(0)).alias("actual_passengers"),
        coalesce("naive", lit(0)).alias("naive_passengers"),
    )


def _network_weekly_profile(history: DataFrame) -> tuple[list[float], int]:
    """Return the network's mean passengers by age modulo 7, and the history length in days."""
    phases = (
        history.groupBy(col("age") % DAYS_PER_WEEK)
        .agg(F.sum("weighted"), F.max("age"))
        .collect()
    )
    history_days = max((max_age + 1 for _, _, max_age in phases), default=0)
    profile = [0.0] * DAYS_PER_WEEK
    for phase, weighted_sum, _ in phases:
        profile[phase] = max(weighted_sum, 0.0) / _phase_weight(phase, history_days)
    return profile, history_days


def _phase_weight(phase: int, span: int | Column) -> float | Column:
    """Return the total weight of the ages ``phase``, ``phase + 7``, ... below ``span``."""
    padded_span = span - phase + DAYS_PER_WEEK - 1
    return (
        DECAY**phase
        * (1 - DECAY ** (padded_span - padded_span % DAYS_PER_WEEK))
        / (1 - DECAY**DAYS_PER_WEEK)
    )
