"""Read a dataset's stored Silver table at the flight and route-day grains used by reports."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import gold
from tarmac.sources.datasets import read_flights


def read_flights_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored flights and add the per-flight counter columns that Gold aggregates."""
    return gold.with_counters(read_flights(spark, data_dir))


def route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily Gold rows with their counters. Spark prunes any unused columns."""
    return gold.route_days(read_flights_with_counters(spark, data_dir))
