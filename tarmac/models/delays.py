"""Predict a scheduled flight's delay using only its route and scheduled departure time.

The model is additive: the global mean plus hour, weekday, origin and route effects, each fitted to
the residuals of the previous terms. Effects are shrunk towards zero by ``PRIOR_FLIGHTS``, so a rare
route relies mostly on its origin effect and an unseen route falls back to it entirely.
Fitting takes one pre-aggregated pass over the flights.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    hour,
    least,
    lit,
    weekday,
    when,
)

from tarmac.functions.clock import timestamp_ntz_literal
from tarmac.functions.flights import is_delayed, is_operated
from tarmac.schemas import ROUTE_KEY
from tarmac.sources.scratch import materialize

PRIOR_FLIGHTS = 20
WEEKDAYS, HOURS = 7, 24
# Clip probabilities away from 0 and 1, since no flight is certain to be on time or late.
MIN_PROBABILITY = 0.005


@dataclass(frozen=True)
class DelayModel:
    """Additive model with a baseline per hour of the week plus origin and route effects."""

    week: list[float]
    effects: DataFrame

    @classmethod
    def fit(cls, flights: DataFrame, target: Column, default: float) -> Self:
        """Fit ``target`` on flights with a scheduled time, using ``default`` if there are none."""
        grouped = flights.groupBy(*ROUTE_KEY, _hour_of_week().alias("slot"))
        slot_totals = materialize(
            grouped.agg(F.count("*").alias("flights"), F.sum(target).alias("target")),
            "delay-cells",
        )
        profile = _fit_weekly_profile(slot_totals, default)

        residual = col("target") - col("flights") * _lookup_hour_of_week(
            profile, col("slot")
        )
        routes = slot_totals.groupBy(*ROUTE_KEY).agg(
            F.sum("flights").alias("flights"), F.sum(residual).alias("rest")
        )
        origin_window = Window.partitionBy("origin")
        origin_effect = _apply_shrinkage(
            F.sum("rest").over(origin_window), F.sum("flights").over(origin_window)
        )
        route_effect = _apply_shrinkage(
            col("rest") - col("flights") * origin_effect, col("flights")
        )
        effects = routes.select(
            *ROUTE_KEY,
            origin_effect.alias("origin_effect"),
            route_effect.alias("route_effect")
        )
        return cls(profile, materialize(effects, "delay-effects"))

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add a ``prediction`` that depends only on origin, dest and ``scheduled_dep_ts``.

        Both effects are resolved per route and materialized, so the flights need only a single
        join, in which Spark can split partitions skewed by a hot route.
        """
        origins = self.effects.groupBy("origin").agg(
            F.max("origin_effect").alias("origin_effect")
        )
        effect = coalesce("origin_effect", lit(0.0)) + coalesce(
            "route_effect", lit(0.0)
        )
        routes = (
            flights.select(*ROUTE_KEY)
            .distinct()
            .join(origins, "origin", "left")
            .join(self.effects.drop("origin_effect"), list(ROUTE_KEY), "left")
            .select(*ROUTE_KEY, effect.alias("effect"))
        )
        joined = flights.join(
            materialize(routes, "route-effects"), list(ROUTE_KEY), "left"
        )
        prediction = _lookup_hour_of_week(self.week, _hour_of_week()) + coalesce(
            "effect", lit(0.0)
        )
        return joined.select(*flights.columns, prediction.alias("prediction"))


def delay_risk(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights before ``cutoff`` and predict the delay probability from then on."""
    train, test = _train_test_split(flights, cutoff)
    scored = DelayModel.fit(train, is_delayed().cast("int"), default=0.5).predict(test)
    lower_clipped = greatest("prediction", lit(MIN_PROBABILITY))
    return scored.select(
        "flight_id",
        least(lower_clipped, lit(1 - MIN_PROBABILITY)).alias("delay_probability"),
        when(is_operated(), is_delayed()).alias("is_delayed"),
    )


def expected_delay(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights before ``cutoff`` and predict the delay in minutes from then on."""
    train, test = _train_test_split(flights, cutoff)
    scored = DelayModel.fit(train, col("delay_min"), default=0.0).predict(test)
    return scored.select(
        "flight_id",
        col("prediction").alias("predicted_delay_min"),
        when(is_operated(), col("delay_min")).alias("actual_delay_min"),
    )


def _train_test_split(
    flights: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    before_cutoff = col("scheduled_dep_ts") < timestamp_ntz_literal(cutoff)
    return flights.filter(before_cutoff & is_operated()), flights.filter(~before_cutoff)


def _hour_of_week() -> Column:
    scheduled = col("scheduled_dep_ts")
    return weekday(scheduled.cast("date")) * HOURS + hour(scheduled)


def _lookup_hour_of_week(profile: list[float], slot: Column) -> Column:
    return from_json(lit(str(profile)), "array<double>")[slot]


def _apply_shrinkage(
    residual: Column | np.ndarray, flights: Column | np.ndarray
) -> Column | np.ndarray:
    return residual / (flights + PRIOR_FLIGHTS)


def _fit_weekly_profile(slot_totals: DataFrame, default: float) -> list[float]:
    """Fit the mean plus hour and weekday effects from totals for the 168 hours of the week."""
    flights, target = np.zeros((2, WEEKDAYS, HOURS))
    for slot, count, target_sum in (
        slot_totals.groupBy("slot").sum("flights", "target").collect()
    ):
        flights.flat[slot], target.flat[slot] = count, target_sum
    profile = np.full_like(
        target, target.sum() / flights.sum() if flights.any() else default
    )
    for axis in (0, 1):
        residual = (target - flights * profile).sum(axis, keepdims=True)
        profile += _apply_shrinkage(residual, flights.sum(axis, keepdims=True))
    return profile.ravel().tolist()
