"""Fast approximate queries with known error margins."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import estimates
from tarmac.operators.silver import clean_and_cast
from tarmac.sources.datasets import read_bronze, read_flights, read_table


def approx_route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delay percentiles per route, which the mean does not capture."""
    return estimates.delay_percentiles(read_flights(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flights per delivery day and cumulatively to gauge duplication early."""
    return estimates.estimate_distinct_flights(
        read_table(spark, data_dir, "flight_feed")
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with at least 1% of the raw feed to detect hot keys and mass redeliveries."""
    return estimates.busiest_routes(clean_and_cast(read_bronze(spark, data_dir)))


def sampled_kpi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate on-time performance per origin from a deterministic 10% sample of flights."""
    return estimates.sampled_punctuality(read_flights(spark, data_dir))
