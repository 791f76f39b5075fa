"""Multivariate outlier detection for route-days on delay, cancellations and passenger load.

Each factor is first scored against the route's own history, or against the network's if the route
has too few days, so that scores for typical days are approximately standard normal. The model then
estimates the covariance of those scores and computes each day's Mahalanobis distance, which also
detects rare combinations of individually unremarkable values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    when,
)

from tarmac.functions.flights import ON_TIME_MINUTES
from tarmac.functions.stats import safe_divide
from tarmac.operators import gold
from tarmac.operators.scores import MIN_SAMPLE_SIZE
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY
from tarmac.sources.scratch import materialize, workspace

FACTORS = ("delay", "cancellation", "passenger")
SCORES = [f"{factor}_score" for factor in FACTORS]
# The 99.9th percentile of the Mahalanobis distance for a three-dimensional normal distribution.
OUTLIER_DISTANCE = 4.03
# Added to each variance so that collinear scores can't make the covariance matrix singular.
RIDGE = 0.01
# Maps each factor that is a per-flight mean to the flight count column that weights it.
WEIGHTS = {"delay": "operated_flights", "load": "flights_with_passengers"}
MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class RouteDayBaseline:
    """Mean vector and inverse covariance matrix of the route-day scores."""

    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, scored: DataFrame) -> Self:
        """Fit on all rows in a single aggregation.

        Variances are floored at 1. Most days have no cancellations, and such a low variance
        would make any cancellation look extreme.
        """
        means = [avg(score) for score in SCORES]
        covariances = [covar_pop(*pair) for pair in product(SCORES, repeat=2)]
        moments = np.array(
            [value or 0.0 for value in scored.agg(*means, *covariances).first()]
        )
        num_scores = len(SCORES)
        covariance = moments[num_scores:].reshape(num_scores, num_scores)
        np.fill_diagonal(covariance, covariance.diagonal().clip(min=1) + RIDGE)
        return cls(moments[:num_scores], np.linalg.inv(covariance))

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's scores from the mean vector."""
        offsets = [
            col(score) - mean for score, mean in zip(SCORES, self.centre.tolist())
        ]
        terms = zip(product(offsets, repeat=2), self.precision.ravel().tolist())
        return sqrt(
            F.abs(sum(left * right * weight for (left, right), weight in terms))
        )


def route_day_outliers(
    route_days: DataFrame, min_distance: float = OUTLIER_DISTANCE
) -> DataFrame:
    """Score every row of ``gold.route_days``.

    ``outlier_score`` is the Mahalanobis distance, ``main_factor`` is the factor with the largest
    absolute score, and ``compared_with`` is the baseline used: ``route`` or ``network``.
    """
    with workspace(route_days.sparkSession, "route-days") as store:
        scored = materialize(_factor_scores(store(route_days)), "factor-scores")
    magnitudes = [
        struct(F.abs(score).alias("size"), lit(factor).alias("factor"))
        for factor, score in zip(FACTORS, SCORES)
    ]
    with_distance = scored.withColumn(
        "outlier_score", RouteDayBaseline.fit(scored).distance()
    )
    return with_distance.select(
        "*",
        (col("outlier_score") >= min_distance).alias("is_outlier"),
        greatest(*magnitudes)["factor"].alias("main_factor"),
    )


def _factor_scores(route_days: DataFrame) -> DataFrame:
    """Score each factor's deviation from its baseline.

    Delays are long-tailed, so a signed log transform compresses values beyond the on-time threshold.
    """
    route_window = Window.partitionBy(*ROUTE_KEY)
    has_history = count("*").over(route_window) >= MIN_SAMPLE_SIZE
    log_delay = signum(gold.mean_delay()) * log1p(
        F.abs(gold.mean_delay()) / ON_TIME_MINUTES
    )
    factors = route_days.withColumns(
        {
            "delay": log_delay,
            "load": safe_divide("passengers", "flights_with_passengers"),
        }
    )
    network_stats = factors.agg(_baseline_stats(F.sum)).scalar()
    route_stats = _baseline_stats(lambda term: F.sum(term).over(route_window))
    with_baseline = factors.withColumn("network", network_stats).withColumns(
        {
            "usual": when(has_history, route_stats).otherwise(col("network")),
            "compared_with": when(has_history, "route").otherwise("network"),
        }
    )
    return with_baseline.select(
        *ROUTE_DAY_KEY,
        "scheduled_flights",
        "avg_delay_min",
        "cancellation_rate",
        "passenger_count",
        "delay_anomaly_flag",
        "compared_with",
        _standardize("delay").alias("delay_score"),
        _cancellation_score(col("usual.cancellation_rate")).alias("cancellation_score"),
        _standardize("load").alias("passenger_score"),
    )


def _baseline_stats(sum_fn: Callable[[Column], Column]) -> Column:
    """Return a struct of baseline statistics for the days that ``sum_fn`` aggregates."""
    stats = []
    for factor, weight in WEIGHTS.items():
        value, flights = col(factor), col(weight)
        mean = safe_divide(sum_fn(value * flights), sum_fn(flights))
        sum_of_squares = sum_fn(value * value * flights) - mean * sum_fn(
            value * flights
        )
        variance = safe_divide(
            sum_of_squares, sum_fn(value.isNotNull().cast("int")) - 1
        )
        stats.append(
            struct(mean.alias("mean"), variance.alias("variance")).alias(factor)
        )
    cancelled = sum_fn(col("cancelled_flights"))
    scheduled = sum_fn(col("scheduled_flights"))
    return struct(
        *stats, ((cancelled + 1) / (scheduled + 2)).alias("cancellation_rate")
    )


def _standardize(factor: str) -> Column:
    """Return a day's z-score against the baseline, or 0 if the variance is only rounding error.

    The score is weighted by the square root of the day's flight count: one late flight on a quiet
    day is less significant than the same average on a busy one.
    """
    baseline = col("usual")[factor]
    residual = (col(factor) - baseline["mean"]) * sqrt(WEIGHTS[factor])
    stddev = when(baseline["variance"] > MIN_VARIANCE, sqrt(baseline["variance"]))
    return safe_divide(residual, stddev, empty=0.0)


def _cancellation_score(baseline_rate: Column) -> Column:
    """Return the binomial deviance residual, which unlike a z-score suits counts as low as 1."""
    flights = col("scheduled_flights")
    cancelled = col("cancelled_flights")
    expected = flights * baseline_rate
    deviance = 2 * sum(
        when(observed > 0, observed * log(observed / fitted)).otherwise(0.0)
        for observed, fitted in (
            (cancelled, expected),
            (flights - cancelled, flights - expected),
        )
    )
    return signum(cancelled - expected) * sqrt(F.abs(deviance))
