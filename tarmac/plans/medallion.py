"""Full load from source CSV to Bronze, Silver and Gold, with logged checks and quality gates."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tarmac.config import (
    DEFAULT_THRESHOLDS,
    DEFAULT_TABLES,
    Limits,
    RunConfig,
    TableNames,
    load_config,
)
from tarmac.functions.clock import timestamp_ntz_literal, utc_now
from tarmac.operators import checks, deliveries, gold, silver
from tarmac.operators.bronze import bronze_rows, missing_columns
from tarmac.operators.quality_log import is_blocking
from tarmac.plans.run_log import (
    StageResult,
    build_check_records,
    build_missing_columns_result,
    build_rejection_records,
)
from tarmac.session import (
    REPORTS_PER_SORT,
    run_in_parallel,
    small_splits,
    scale_shuffle_partitions,
)
from tarmac.sources.csv import read_csv
from tarmac.sources.stores import FolderStore, TableStore

STAGES = tuple(layer.stage for layer in checks.LAYERS)


@dataclass(frozen=True)
class Medallion:
    """The stages of a full load. Each overwrites its tables and collects metrics while writing."""

    store: TableStore
    tables: TableNames = DEFAULT_TABLES
    limits: Limits = DEFAULT_THRESHOLDS
    clock: Callable[[], datetime] = utc_now

    def load_bronze(self, source_df: DataFrame, *passthrough_cols: str) -> StageResult:
        """Overwrite Bronze with the source rows. Nothing is written if a column is missing."""
        started_at = self.clock()
        if missing := missing_columns(source_df):
            return build_missing_columns_result(missing, started_at)
        bronze_df, observation = checks.BRONZE.observe(
            bronze_rows(source_df, started_at, *passthrough_cols)
        )
        self.store.replace(self.tables.bronze, bronze_df)
        metrics = {checks.REQUIRED_COLUMNS: 0, **observation.get}
        return self._result(checks.BRONZE, started_at, metrics)

    def load_deliveries(self, files_df: DataFrame) -> StageResult:
        """Overwrite Bronze with the rows of the delivered files, and log any rejected files."""
        rejections_df = build_rejection_records(
            deliveries.rejected_files(files_df), self.clock()
        )
        _, result = run_in_parallel(
            self.store.spark,
            lambda: self.store.append(self.tables.log, rejections_df),
            lambda: self.load_bronze(deliveries.parse_deliveries(files_df), "file_id"),
        )
        return result

    def load_silver(
        self, bronze_df: DataFrame, reports: int | None = None
    ) -> StageResult:
        """Overwrite Silver with ``bronze_df`` deduplicated to the best complete record per flight.

        ``reports`` is the input row count used to size the shuffle. It is computed if omitted.
        """
        started_at = self.clock()
        typed_df = silver.clean_and_cast(
            scale_shuffle_partitions(bronze_df, reports, REPORTS_PER_SORT)
        )
        deduplicated_df, observation = checks.SILVER.observe(
            silver.deduplicate_flights(typed_df)
        )
        flights_df = silver.silver_rows(
            deduplicated_df, self.limits.on_time_delay_threshold_minutes
        )
        silver_df = flights_df.withColumn(
            "silver_loaded_at", timestamp_ntz_literal(started_at)
        )
        with small_splits(bronze_df.sparkSession):
            self.store.replace(self.tables.silver, silver_df)
        return self._result(checks.SILVER, started_at, observation.get)

    def load_gold(
        self, flights_df: DataFrame, written_at: datetime | None = None
    ) -> StageResult:
        """Rebuild both Gold tables from the Silver rows in ``flights_df``.

        Freshness is measured from the latest ``silver_loaded_at``, which is the load's start time.
        Since a load can take hours, pass its finish time as ``written_at`` to use that instead.
        """
        started_at = self.clock()
        scaled_df = scale_shuffle_partitions(flights_df)
        with small_splits(flights_df.sparkSession):
            daily_metrics, hourly_metrics, age = run_in_parallel(
                self.store.spark,
                lambda: self.load_daily(scaled_df),
                lambda: self.load_hourly(scaled_df),
                lambda: _age_in_minutes(flights_df, written_at, started_at),
            )
        return self._result(
            checks.GOLD,
            started_at,
            daily_metrics | hourly_metrics | {checks.FRESHNESS: age},
        )

    def load_daily(self, flights_df: DataFrame) -> dict[str, float]:
        """Overwrite only the daily route table and return its metrics.

        The counter columns are stored too, so every summary can be derived from this table.
        """
        daily_df = gold.route_days(
            gold.with_counters(flights_df, self.limits), self.limits
        )
        columns = dict.fromkeys((*gold.DAILY_COLUMNS, *gold.COUNTERS))
        daily_df, observation = checks.GOLD.observe(daily_df.select(*columns))
        self._replace_gold(self.tables.daily, daily_df)
        return observation.get

    def load_hourly(self, flights_df: DataFrame) -> dict[str, float]:
        """Overwrite only the hourly volume table and return its metrics."""
        observation = Observation()
        hourly_df = gold.hourly_volume(flights_df, self.limits)
        observed_df = hourly_df.observe(
            observation, count("*").alias(checks.HOURLY_ROWS)
        )
        self._replace_gold(self.tables.hourly, observed_df)
        return observation.get

    def gate(self, result: StageResult, attempt: int = 1) -> StageResult:
        """Append a stage's check results to the log, then raise if an ERROR check failed."""
        self.store.append(
            self.tables.log, build_check_records(self.store.spark, [result], attempt)
        )
        checks.enforce_quality_gate(result.checks)
        return result

    def _replace_gold(self, table_name: str, df: DataFrame) -> None:
        self.store.replace(
            table_name,
            df.withColumn("gold_loaded_at", timestamp_ntz_literal(self.clock())),
        )

    def _result(
        self, layer: checks.LayerCheckSuite, started_at: datetime, metrics: dict
    ) -> StageResult:
        return StageResult(
            started_at, self.clock(), metrics, layer.assess(metrics, self.limits)
        )


class LayerCounts(NamedTuple):
    """Row counts of the four tables after a run, and the number of anomalous route-days."""

    bronze_rows: int
    silver_rows: int
    gold_daily_rows: int
    gold_hourly_rows: int
    anomalies: int


def run_medallion(
    store: TableStore, config_path: str, resume: bool = False
) -> list[StageResult]:
    """Run the stages in order, each from its upstream table, and stop at the first failed gate.

    With ``resume``, the stages that the quality log shows as passed are skipped and their tables
    reused, so a failed run can continue once its config or data has been corrected.
    """
    config = load_config(store.spark, config_path)
    passed_count, attempt = (
        _find_resume_point(store, config.tables) if resume else (0, 1)
    )
    return _run_stages(store, config, STAGES[passed_count:], attempt)


def run_stage(store: TableStore, config_path: str, stage: str) -> StageResult:
    """Run one of ``STAGES`` and its quality gate, for schedulers that sequence the stages."""
    [result] = _run_stages(
        store, load_config(store.spark, config_path), [stage], attempt=1
    )
    return result


def run_folder_pipeline(
    spark: SparkSession,
    input_path: str,
    root: str,
    report: Callable[[LayerCounts], None] = print,
    **source_options: str,
) -> None:
    """Build every layer in folders under ``root``, enforcing the quality gate only at the end.

    The quality log is overwritten like the other tables, so it covers only this run. The counts are
    passed to ``report`` before the gate, which may raise. Only a missing column stops the run early.
    """
    store = FolderStore(spark, root)
    pipeline = Medallion(store)
    tables = DEFAULT_TABLES
    results = [pipeline.load_bronze(read_csv(spark, input_path, **source_options))]
    has_required_columns = results[0].measured[checks.REQUIRED_COLUMNS] == 0
    if has_required_columns:
        report_count = results[0].measured[checks.BRONZE_ROWS]
        results.append(pipeline.load_silver(store.read(tables.bronze), report_count))
        results.append(
            pipeline.load_gold(store.read(tables.silver), results[-1].checked_at)
        )
    store.replace(tables.log, build_check_records(spark, results))
    if has_required_columns:
        report(get_layer_counts(*(result.measured for result in results)))
    checks.enforce_quality_gate(check for result in results for check in result.checks)


def get_layer_counts(
    bronze_metrics: dict, silver_metrics: dict, gold_metrics: dict
) -> LayerCounts:
    """Extract the row and anomaly counts from the metrics of the three stages."""
    return LayerCounts(
        bronze_metrics[checks.BRONZE_ROWS],
        silver_metrics["silver_rows"],
        gold_metrics[checks.DAILY_ROWS],
        gold_metrics[checks.HOURLY_ROWS],
        gold_metrics[checks.ANOMALIES],
    )


def _run_stages(
    store: TableStore, config: RunConfig, stages: Sequence[str], attempt: int
) -> list[StageResult]:
    """Run consecutive stages. Each reads its input only after the previous quality gate passes."""
    pipeline = Medallion(store, config.tables, config.limits)
    results = []
    for stage in stages:
        match stage:
            case "bronze":
                result = pipeline.load_bronze(config.read_source(store.spark))
            case "silver":
                report_count = (
                    results[-1].measured[checks.BRONZE_ROWS] if results else None
                )
                result = pipeline.load_silver(
                    store.read(config.tables.bronze), report_count
                )
            case "gold":
                written_at = results[-1].checked_at if results else None
                result = pipeline.load_gold(
                    store.read(config.tables.silver), written_at
                )
            case _:
                raise ValueError(f"Not a stage: {stage!r}")
        results.append(pipeline.gate(result, attempt))
    return results


def _find_resume_point(store: TableStore, tables: TableNames) -> tuple[int, int]:
    """Return the number of stages to skip and the next attempt number.

    A stage can be skipped if its latest checks passed and are no older than the previous stage's,
    and its output tables still exist.
    """
    if not store.exists(tables.log):
        return 0, 1
    check_status = struct("checked_at", "attempt", is_blocking().alias("blocked"))
    log_df = store.read(tables.log).filter(col("stage").isin(*STAGES))
    latest_by_stage = dict(log_df.groupBy("stage").agg(F.max(check_status)).collect())
    output_tables = ([tables.bronze], [tables.silver], [tables.daily, tables.hourly])

    passed_count, prev_checked_at = 0, datetime.min
    for stage, table_names in zip(STAGES, output_tables):
        latest = latest_by_stage.get(stage)
        is_valid = (
            latest is not None
            and not latest.blocked
            and latest.checked_at >= prev_checked_at
        )
        if not (is_valid and all(map(store.exists, table_names))):
            break
        passed_count = passed_count + 1
        prev_checked_at = latest.checked_at
    return passed_count, (
        max(latest_by_stage.values()).attempt + 1 if latest_by_stage else 1
    )


def _age_in_minutes(
    flights_df: DataFrame, written_at: datetime | None, now: datetime
) -> float:
    """Return the minutes since Silver was last loaded, or infinity if it has never been loaded."""
    last_loaded_at = written_at or flights_df.agg(F.max("silver_loaded_at")).first()[0]
    return (now - last_loaded_at) / timedelta(minutes=1) if last_loaded_at else math.inf
