"""Incremental loads: watermarked appends, Silver merges, Gold refreshes and their change sets."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tarmac.config import DEFAULT_THRESHOLDS, DEFAULT_TABLES, RunConfig
from tarmac.functions.clock import timestamp_ntz_literal, utc_now
from tarmac.operators import alerts, checks, gold, merge, report
from tarmac.operators.joins import join_null_safe
from tarmac.operators.silver import (
    build_flight_versions,
    rebuild_silver_as_of,
    clean_and_cast,
)
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.plans.incremental_tables import IncrementalGold, watermark
from tarmac.plans.scheduled import run_scheduled
from tarmac.queries.history import read_flights_with_counters
from tarmac.queries.loads import STRICT_LIMITS, closed_gate_reported
from tarmac.schemas import LOAD_TIMESTAMP_COLUMNS, ROUTE_DAY_KEY
from tarmac.session import run_in_parallel
from tarmac.sources.datasets import read_bronze, read_flights, read_table
from tarmac.sources.files import Folder
from tarmac.sources.records import from_records
from tarmac.sources.scratch import (
    materialize,
    scoped_scratch_folder,
    create_scratch_folder,
)
from tarmac.sources.stores import CatalogStore

# High watermark of the stored Silver table, which contains everything loaded up to this time.
HISTORY_WATERMARK = datetime(2025, 4, 1)
# Scheduled run times. Each run reads the data delivered by then; the last has no cutoff.
BRONZE_SCHEDULE = (
    datetime(2025, 6, 1),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1),
    None,
)
MERGE_SCHEDULE = (datetime(2025, 4, 3), datetime(2025, 4, 6), None)
INTERRUPTED_RUN = 2
END_OF_JUNE = datetime(2025, 7, 1)
# Inclusive date range of the deliveries available to the first hourly run.
FIRST_DELIVERY_RANGE = (date(2025, 8, 11), date(2025, 8, 20))
# Dates of the bad deliveries to roll back.
BAD_DELIVERY_DAYS = (date(2025, 5, 31), date(2025, 7, 7))


def bronze_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to Bronze incrementally over scheduled runs and return one row per run."""
    feed = read_table(spark, data_dir, "flight_feed")
    root = create_scratch_folder(spark, "lakehouse")
    runs = []
    for run_no, cutoff in enumerate(BRONZE_SCHEDULE, start=1):
        lakehouse = IncrementalLakehouse(spark, root)
        rows_appended = lakehouse.run_bronze(_filter_delivered_by(feed, cutoff))
        row_count = lakehouse.bronze_result().measured[checks.BRONZE_ROWS]
        runs.append(
            (
                run_no,
                rows_appended,
                row_count,
                watermark(lakehouse.bronze.table.state()),
            )
        )
    schema = (
        "run_no int, rows_appended bigint, bronze_rows bigint, watermark timestamp_ntz"
    )
    return from_records(spark, runs, schema)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates newer than the watermark into stored Silver and return the full table."""
    silver = _seed_lakehouse_from_history(spark, data_dir).silver
    silver.merge_new(read_table(spark, data_dir, "flight_updates"))
    return silver.flights().drop(*LOAD_TIMESTAMP_COLUMNS, "reports")


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that merging the updates would insert, update or delete."""
    return merge.flight_changes(_dry_run_merge(spark, data_dir))


def gold_daily_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after a merge. Only the affected routes are ``refreshed``."""
    lakehouse = _seed_lakehouse_from_history(spark, data_dir)
    refreshed = _refresh_after_merge(spark, data_dir, lakehouse, lakehouse.daily)
    return refreshed.select(*gold.DAILY_COLUMNS, "refreshed")


def gold_hourly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after a merge. Only the affected route-days are ``refreshed``."""
    lakehouse = _seed_lakehouse_from_history(spark, data_dir)
    refreshed = _refresh_after_merge(spark, data_dir, lakehouse, lakehouse.hourly)
    return refreshed.select(*gold.HOURLY_COLUMNS, "refreshed")


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the updates through all layers in scheduled runs and return counts for each run.

    One run is interrupted after Silver and restarted, which does not affect the results.
    """
    root = create_scratch_folder(spark, "lakehouse")
    IncrementalLakehouse(spark, root).adopt(
        read_flights(spark, data_dir), HISTORY_WATERMARK
    )
    updates = read_table(spark, data_dir, "flight_updates")
    deliveries = updates.withColumnRenamed("bronze_loaded_at", "delivered_at")
    runs = []
    for run_no, cutoff in enumerate(MERGE_SCHEDULE, start=1):
        source = _filter_delivered_by(deliveries, cutoff)
        if run_no == INTERRUPTED_RUN:
            interrupted = IncrementalLakehouse(spark, root)
            interrupted.bronze.load(source)
            interrupted.merge_bronze()
        runs.append((run_no, *IncrementalLakehouse(spark, root).run(source)))
    schema = (
        "run_no int, rows_appended bigint, silver_rows bigint, gold_daily_rows bigint, "
        "gold_hourly_rows bigint, anomalies bigint"
    )
    return from_records(spark, runs, schema)


def scheduled_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files in three hourly runs and return one row of catalog metrics per run.

    The second run picks up the remaining files, including late arrivals. The third simulates a
    stalled feed.
    """
    files = read_table(spark, data_dir, "flight_files")
    is_first_batch = (
        col("delivered_at").cast("date").between(*FIRST_DELIVERY_RANGE).eqNullSafe(True)
    )
    store = CatalogStore(spark, f"tarmac_{uuid.uuid4().hex}")
    start = utc_now()
    runs = []
    with scoped_scratch_folder(spark, "lakehouse") as root:
        folder = Folder(spark, root)
        landing_path = f"{root}/inbox.parquet"
        folder.create_text("settings.json", RunConfig(landing_path).to_json())
        database_path = f"{folder.qualified_path()}/database"
        spark.sql(
            f"CREATE DATABASE {store.database} LOCATION {{place}}", place=database_path
        )
        try:
            for run_no, batch_filter in enumerate(
                [is_first_batch, ~is_first_batch, None], start=1
            ):
                if batch_filter is not None:
                    files.filter(batch_filter).write.parquet(
                        landing_path, mode="append"
                    )
                scheduled_at = start + timedelta(hours=run_no - 1)
                with closed_gate_reported() as failed_checks:
                    run_scheduled(
                        spark,
                        f"{root}/settings.json",
                        root,
                        store.database,
                        scheduled_at,
                    )
                halted_stage = failed_checks[0].stage if failed_checks else None
                runs.append(
                    (
                        run_no,
                        halted_stage,
                        _format_check_names(failed_checks),
                        *_collect_report_totals(store),
                    )
                )
        finally:
            spark.sql(f"DROP DATABASE {store.database} CASCADE")
    schema = (
        "run_no int, halted_stage string, failed_checks string, bronze_rows bigint, "
        "silver_rows bigint, gold_daily_rows bigint, gold_hourly_rows bigint, "
        "avg_delay_min double, on_time_pct double, cancellation_rate double, "
        "anomalous_route_days bigint, passenger_throughput bigint"
    )
    return from_records(spark, runs, schema)


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two days of deliveries and return the daily table with prior flight counts."""
    bronze = read_bronze(spark, data_dir)
    lakehouse = IncrementalLakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lakehouse.silver.rebuild(bronze).publish()
    lakehouse.refresh_gold()
    flights_before = col("scheduled_flights").alias("flights_before")
    before = materialize(
        lakehouse.daily.rows().select(*ROUTE_DAY_KEY, flights_before), "route-days"
    )

    is_bad_delivery = col("bronze_loaded_at").cast("date").isin(*BAD_DELIVERY_DAYS)
    lakehouse.withdraw(bronze.filter(is_bad_delivery), bronze)
    after = lakehouse.daily.rows().select(*gold.DAILY_COLUMNS)
    return join_null_safe(after, before, ROUTE_DAY_KEY, "left").fillna(
        0, "flights_before"
    )


def anomaly_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that merging the updates would raise or clear, on existing or new days."""
    changes = merge.counter_changes(_dry_run_merge(spark, data_dir))
    return alerts.detect_alert_changes(
        read_flights_with_counters(spark, data_dir), changes
    )


def silver_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each flight's version history across deliveries for point-in-time reads of Silver."""
    return build_flight_versions(clean_and_cast(read_bronze(spark, data_dir)))


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_JUNE
) -> DataFrame:
    """Rebuild Silver as of a given time to reproduce a report without later corrections."""
    return rebuild_silver_as_of(
        read_bronze(spark, data_dir), timestamp_ntz_literal(as_of)
    )


def silver_publish_after_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to replace stored Silver from the feed, under strict and then default thresholds.

    Return one row per attempt with the failed checks and the table state visible to readers.
    """
    root = create_scratch_folder(spark, "lakehouse")
    silver = IncrementalLakehouse(spark, root).silver
    silver.adopt(read_flights(spark, data_dir), HISTORY_WATERMARK)
    candidate = silver.rebuild(read_bronze(spark, data_dir))
    attempts = []
    for attempt, thresholds in enumerate([STRICT_LIMITS, DEFAULT_THRESHOLDS], start=1):
        with closed_gate_reported() as failed_checks:
            IncrementalLakehouse(spark, root, limits=thresholds).publish_after_gate(
                candidate, attempt
            )
        table_stats = silver.flights().agg(
            count("*"), F.min("flight_date"), F.max("flight_date")
        )
        attempts.append(
            (
                attempt,
                _format_check_names(failed_checks),
                not failed_checks,
                *table_stats.first(),
            )
        )
    schema = (
        "attempt int, failed_checks string, published boolean, table_rows bigint, first_date date, "
        "last_date date"
    )
    return from_records(spark, attempts, schema)


def _format_check_names(failed_checks: list[checks.CheckResult]) -> str:
    return ", ".join(sorted(check.check_name for check in failed_checks))


def _collect_report_totals(store: CatalogStore) -> list:
    """Return row counts for the four tables (0 if not yet created), then the report totals."""
    tables = DEFAULT_TABLES
    metric_columns = (
        *report.MEAN_DECIMALS,
        "anomalous_route_days",
        "passenger_throughput",
    )
    table_names = (tables.bronze, tables.silver, tables.daily, tables.hourly)
    count_tasks = (
        store.read(name).count if store.exists(name) else int for name in table_names
    )
    row_counts = run_in_parallel(store.spark, *count_tasks)
    if not row_counts[table_names.index(tables.daily)]:
        return [*row_counts, *[None] * len(metric_columns)]
    return [
        *row_counts,
        *report.measures(store.read(tables.daily)).select(*metric_columns).first(),
    ]


def _filter_delivered_by(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    return (
        df.filter(col("delivered_at") <= timestamp_ntz_literal(cutoff))
        if cutoff
        else df
    )


def _seed_lakehouse_from_history(
    spark: SparkSession, data_dir: str
) -> IncrementalLakehouse:
    lakehouse = IncrementalLakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lakehouse.silver.adopt(read_flights(spark, data_dir), HISTORY_WATERMARK)
    return lakehouse


def _dry_run_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = read_table(spark, data_dir, "flight_updates")
    new_updates = updates.filter(
        col("bronze_loaded_at") > timestamp_ntz_literal(HISTORY_WATERMARK)
    )
    return merge.dry_run_merge(
        read_flights(spark, data_dir), clean_and_cast(new_updates)
    )


def _refresh_after_merge(
    spark: SparkSession,
    data_dir: str,
    lakehouse: IncrementalLakehouse,
    table: IncrementalGold,
) -> DataFrame:
    """Materialize a Gold table, merge the updates into Silver, then refresh the Gold table."""
    table.refresh()
    lakehouse.silver.merge_new(read_table(spark, data_dir, "flight_updates"))
    table.refresh()
    return table.rows().withColumn("refreshed", col("silver_merge") > 0)
