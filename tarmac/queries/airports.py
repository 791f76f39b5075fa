"""Airport-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import airports, network
from tarmac.queries.history import read_flights_with_counters, route_days
from tarmac.queries.loads import HISTORY_RUN_TIME, config_load
from tarmac.sources.datasets import read_flights


def airport_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outbound and inbound traffic, on-time rates and route anomalies per airport-day."""
    return airports.daily_performance(route_days(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure hour with the most passengers for each airport and day."""
    return airports.peak_hours(read_flights_with_counters(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's centrality in the route network to show where delays matter most."""
    return network.hub_rank(read_flights(spark, data_dir))


def delay_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and passengers per origin airport in each of the five delay buckets."""
    return airports.delay_distribution(read_flights(spark, data_dir))


def origin_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data freshness per origin, since table-level freshness can mask stale airports."""
    return airports.freshness(read_flights(spark, data_dir), HISTORY_RUN_TIME)


def on_time_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's on-time rate under each config's on-time threshold."""
    configs = config_load(spark, data_dir)
    return airports.punctuality_by_config(read_flights(spark, data_dir), configs)
