"""Full loads: individual layers, end-to-end pipeline runs and config validation."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarmac.config import Limits, RunConfig, validate_configs
from tarmac.operators import checks
from tarmac.operators.checks import CheckResult, QualityGateError
from tarmac.operators.gold import DAILY_COLUMNS
from tarmac.operators.silver import clean_and_cast
from tarmac.plans.medallion import Medallion, run_folder_pipeline, run_medallion
from tarmac.schemas import LOAD_TIMESTAMP_COLUMNS, TYPED_COLUMNS
from tarmac.session import small_splits
from tarmac.sources.csv import write_csv
from tarmac.sources.datasets import read_bronze, read_flights, read_source, read_table
from tarmac.sources.files import Folder
from tarmac.sources.records import from_records
from tarmac.sources.scratch import scoped_scratch_folder, create_scratch_folder
from tarmac.sources.stores import FolderStore

# Reference time for the freshness check on the stored Silver table.
HISTORY_RUN_TIME = datetime(2025, 4, 1, 0, 45)
# Thresholds that allow at most 1% row loss between Bronze and Silver.
STRICT_LIMITS = Limits(min_silver_to_bronze_row_ratio=0.99)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV feed into Bronze as raw strings and return the table."""
    pipeline = _create_pipeline(spark)
    with feed_as_csv(
        spark, data_dir
    ) as config, closed_gate_reported() as failed_checks:
        pipeline.gate(pipeline.load_bronze(config.read_source(spark)))
    if not pipeline.store.exists(pipeline.tables.bronze):
        raise QualityGateError(failed_checks)
    return _written(pipeline, pipeline.tables.bronze)


def bronze_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into Bronze using each file's header, and log files with missing columns."""
    pipeline = _create_pipeline(spark)
    with closed_gate_reported():
        pipeline.gate(
            pipeline.load_deliveries(read_table(spark, data_dir, "flight_files"))
        )
    return _written(pipeline, pipeline.tables.bronze)


def silver_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed feed records before deduplication."""
    return clean_and_cast(read_bronze(spark, data_dir)).select(*TYPED_COLUMNS)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver: deduplicate the feed by flight and drop rows with missing keys."""
    pipeline = _create_pipeline(spark)
    with closed_gate_reported():
        pipeline.gate(pipeline.load_silver(read_bronze(spark, data_dir)))
    return _written(pipeline, pipeline.tables.silver)


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both Gold tables from stored Silver and return the five logged check results."""
    pipeline = replace(_create_pipeline(spark), clock=lambda: HISTORY_RUN_TIME)
    with closed_gate_reported():
        pipeline.gate(pipeline.load_gold(read_flights(spark, data_dir)))
    return pipeline.store.read(pipeline.tables.log).select(*CheckResult._fields)


def gold_daily_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of flight counts, on-time rates and delay anomalies per day and route."""
    pipeline = _create_pipeline(spark)
    pipeline.load_daily(read_flights(spark, data_dir))
    return pipeline.store.read(pipeline.tables.daily).select(*DAILY_COLUMNS)


def gold_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of flight, passenger and delayed flight counts per day, hour and route."""
    pipeline = _create_pipeline(spark)
    pipeline.load_hourly(read_flights(spark, data_dir))
    return _written(pipeline, pipeline.tables.hourly)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three gated stages on the feed and return check results for the stages that ran."""
    store = FolderStore(spark, create_scratch_folder(spark, "lakehouse"))
    with feed_as_csv(spark, data_dir) as config:
        _run_attempt(store, config, "settings.json")
    return _read_logged_checks(store, config)


def medallion_resume_after_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with strict thresholds, resume with the defaults, and return both attempts' checks."""
    store = FolderStore(spark, create_scratch_folder(spark, "lakehouse"))
    with feed_as_csv(spark, data_dir) as config:
        _run_attempt(store, replace(config, limits=STRICT_LIMITS), "strict.json")
        _run_attempt(store, config, "corrected.json", resume=True)
    return _read_logged_checks(store, config, "attempt")


def lakehouse_folder_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers to folders, apply one final quality gate, and return one row of counts."""
    root = create_scratch_folder(spark, "lakehouse")
    counts = []
    with feed_as_csv(
        spark, data_dir
    ) as config, closed_gate_reported() as failed_checks:
        run_folder_pipeline(spark, config.source_csv_path, root, counts.append)
    if not counts:
        raise QualityGateError(failed_checks)
    schema = (
        "bronze_rows bigint, silver_rows bigint, gold_daily_rows bigint, "
        "gold_hourly_rows bigint, anomalies bigint, failed_checks bigint"
    )
    return from_records(spark, [(*counts[0], len(failed_checks))], schema)


def config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every config document and return the parsed settings of the valid ones."""
    return validate_configs(read_table(spark, data_dir, "run_configs"))


@contextmanager
def feed_as_csv(spark: SparkSession, data_dir: str) -> Iterator[RunConfig]:
    """Export the archived feed to its original CSV format and yield a config that reads it.

    The files are compressed because plain CSV is larger than all layers combined. A small split
    size prevents a single task from reading many files at once.
    """
    with scoped_scratch_folder(spark, "feed") as folder, small_splits(spark):
        path = f"{folder}/csv"
        write_csv(
            read_source(spark, data_dir).drop("delivered_at"), path, compression="gzip"
        )
        yield RunConfig(path)


@contextmanager
def closed_gate_reported() -> Iterator[list[CheckResult]]:
    """Suppress ``QualityGateError``, log a warning and add its failed checks to the yielded list."""
    failed_checks = []
    try:
        yield failed_checks
    except QualityGateError as error:
        logging.getLogger(__name__).warning("%s", error)
        failed_checks.extend(error.failed)


def _create_pipeline(spark: SparkSession) -> Medallion:
    return Medallion(FolderStore(spark, create_scratch_folder(spark, "lakehouse")))


def _written(pipeline: Medallion, table: str) -> DataFrame:
    return pipeline.store.read(table).drop(*LOAD_TIMESTAMP_COLUMNS)


def _run_attempt(
    store: FolderStore, config: RunConfig, file_name: str, resume: bool = False
) -> None:
    Folder(store.spark, store.root).create_text(file_name, config.to_json())
    with closed_gate_reported():
        run_medallion(store, f"{store.root}/{file_name}", resume)


def _read_logged_checks(
    store: FolderStore, config: RunConfig, *leading_columns: str
) -> DataFrame:
    """Read the quality log, omitting time-dependent columns and nulling the freshness value."""
    check_value = when(col("check_name") != checks.FRESHNESS, col("check_value"))
    log_df = store.read(config.tables.log).withColumn("check_value", check_value)
    return log_df.select(*leading_columns, *CheckResult._fields)
