"""Models trained on the stored flights. The last two weeks are held out for scoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.models import delays, forecast, outliers, timetables
from tarmac.queries.history import read_flights_with_counters, route_days
from tarmac.sources.datasets import read_flights

HOLDOUT_START = datetime(2025, 3, 18)


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout flight's probability of a delay over 15 minutes and its actual label."""
    return delays.delay_risk(read_flights(spark, data_dir), HOLDOUT_START)


def delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's delay, a better imputation for missing delays than 0."""
    return delays.expected_delay(read_flights(spark, data_dir), HOLDOUT_START)


def passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily passengers per origin airport, alongside the actuals."""
    return forecast.forecast_passengers(
        read_flights_with_counters(spark, data_dir), HOLDOUT_START.date()
    )


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four timetable types by their departure time distribution."""
    return timetables.cluster_timetables(read_flights(spark, data_dir))


def route_day_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multivariate outlier scores per route-day from delay, cancellations and passengers."""
    return outliers.route_day_outliers(route_days(spark, data_dir))
