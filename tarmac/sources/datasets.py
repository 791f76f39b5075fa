"""Readers for a dataset, a folder of input tables stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas

SCHEMAS = {
    "flight_feed": schemas.FEED_SCHEMA,
    "flight_history": schemas.SILVER_SCHEMA,
    "flight_updates": schemas.BRONZE_SCHEMA,
    "flight_files": schemas.DELIVERY_SCHEMA,
    "quality_history": schemas.QUALITY_LOG_SCHEMA,
    "run_configs": schemas.SETTINGS_DOCUMENT_SCHEMA,
    "report_filters": schemas.REPORT_FILTER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with an inferred schema so that jobs can validate its actual columns."""
    return spark.read.parquet(table_path(data_dir, "flight_feed"))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a Bronze table, using the delivery time as the load timestamp."""
    feed_df = read_table(spark, data_dir, "flight_feed")
    return feed_df.withColumnRenamed("delivered_at", "bronze_loaded_at")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Silver table, which has one typed row per flight."""
    return read_table(spark, data_dir, "flight_history")
