"""Data quality queries: checks, quality gate dry runs, quarantine and audits."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import validate_configs
from tarmac.operators import audits, checks, deliveries
from tarmac.operators.preview import gate_outcomes, preview_checks
from tarmac.operators.silver import clean_and_cast
from tarmac.plans.medallion import Medallion
from tarmac.sources.datasets import read_bronze, read_flights, read_source, read_table
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.stores import FolderStore

QUARANTINE_TABLE = "silver_rejected_rows"


def bronze_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five Bronze checks on the feed: required columns, row count and blank keys."""
    return checks.bronze_checks(read_source(spark, data_dir))


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine Silver checks on the feed: row loss, duplicates removed and null rates."""
    return checks.silver_checks(read_bronze(spark, data_dir))


def delivery_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze checks per delivered file to find files that would fail the quality gate."""
    return deliveries.delivery_checks(read_table(spark, data_dir, "flight_files"))


def preview_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all 19 checks on the feed in a single pass, without writing any tables."""
    return preview_checks(read_source(spark, data_dir))


def quality_gate_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid config, report the stage where a run would halt and its failed checks."""
    configs_df = validate_configs(read_table(spark, data_dir, "run_configs"))
    return gate_outcomes(read_source(spark, data_dir), configs_df)


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all records excluded from Silver and return the quarantine table."""
    typed_df = clean_and_cast(read_bronze(spark, data_dir))
    store = FolderStore(spark, create_scratch_folder(spark, "quarantine"))
    store.replace(QUARANTINE_TABLE, audits.rejected_rows(typed_df))
    return store.read(QUARANTINE_TABLE)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with duplicate records and list their conflicting fields."""
    return audits.duplicate_conflicts(clean_and_cast(read_bronze(spark, data_dir)))


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, unparseable and altered values per source column; Silver's defaults hide them."""
    return audits.parse_failures(read_bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from the feed and reconcile the stored layers' totals by date."""
    bronze_df = read_bronze(spark, data_dir)
    pipeline = Medallion(FolderStore(spark, create_scratch_folder(spark, "lakehouse")))
    read = pipeline.store.read
    tables = pipeline.tables
    written_at = pipeline.load_silver(bronze_df).checked_at
    silver_df = read(tables.silver)
    pipeline.load_gold(silver_df, written_at)
    return audits.reconcile_layers(
        bronze_df, silver_df, read(tables.daily), read(tables.hourly)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record arrival lag in hours after scheduled departure, to tune allowed lateness."""
    return audits.arrival_lags(read_table(spark, data_dir, "flight_feed"))


def delay_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights whose timestamps, delay and status are inconsistent."""
    return audits.find_inconsistent_flights(read_flights(spark, data_dir))
