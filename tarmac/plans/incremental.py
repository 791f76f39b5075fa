"""Scheduled runs that append to Bronze, merge into Silver and refresh Gold."""

import math
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import DEFAULT_THRESHOLDS, DEFAULT_TABLES, Limits, TableNames
from tarmac.functions.clock import utc_now
from tarmac.operators import checks
from tarmac.operators.bronze import missing_columns
from tarmac.plans.incremental_tables import (
    Clock,
    IncrementalBronze,
    IncrementalGold,
    IncrementalSilver,
    SilverCandidate,
)
from tarmac.plans.run_log import (
    StageResult,
    build_check_records,
    build_missing_columns_result,
)
from tarmac.session import run_in_parallel
from tarmac.sources.stores import register_tables, resolve_table_folder
from tarmac.sources.tables import ParquetTable


class RunReport(NamedTuple):
    """Counts for a run: rows ingested, resulting table sizes and anomalous route-days."""

    rows_appended: int
    silver_rows: int
    gold_daily_rows: int
    gold_hourly_rows: int
    anomalies: int


class IncrementalLakehouse:
    """The incremental tables under one root. Progress is stored in the tables, not this object."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: TableNames = DEFAULT_TABLES,
        limits: Limits = DEFAULT_THRESHOLDS,
        clock: Clock = utc_now,
    ):
        self._spark = spark
        self._limits = limits
        self._clock = clock
        self.bronze = IncrementalBronze(
            spark, resolve_table_folder(root, tables.bronze), clock
        )
        self.silver = IncrementalSilver(
            spark, resolve_table_folder(root, tables.silver), limits, clock
        )
        self.daily = IncrementalGold.daily(
            resolve_table_folder(root, tables.daily), self.silver
        )
        self.hourly = IncrementalGold.hourly(
            resolve_table_folder(root, tables.hourly), self.silver
        )
        self.log = ParquetTable(spark, resolve_table_folder(root, tables.log))

    def register(self, database: str) -> None:
        """Register the tables written so far in the catalog. Call this after each run."""
        layers = (self.bronze, self.silver, self.daily, self.hourly)
        register_tables(database, self.log, *(layer.table for layer in layers))

    def adopt(self, flights_df: DataFrame, loaded_until: datetime) -> None:
        """Bootstrap from a Silver table that holds everything delivered up to ``loaded_until``."""
        self.bronze.table.draft().publish(watermark=str(loaded_until))
        self.silver.adopt(flights_df, loaded_until)
        self.refresh_gold()

    def run(
        self, source_df: DataFrame, scheduled_at: datetime | None = None
    ) -> RunReport:
        """Ingest data delivered since the last run, and complete any interrupted work.

        Every run logs Gold's checks, so a stalled feed fails the freshness check. A retry with the
        same ``scheduled_at`` doesn't log them twice. Checks are non-blocking, because blocking one
        increment would block all later ones. Only a missing source column raises
        ``QualityGateError``.
        """
        self._require_columns(source_df)
        self.bronze.load(source_df)
        return self.finish_run(scheduled_at)

    def finish_run(self, scheduled_at: datetime | None = None) -> RunReport:
        """Run the steps after the Bronze load. Use in place of ``run`` if the source has no files."""
        self.merge_bronze()
        self.refresh_gold()
        log_state = self.log.draft().state
        silver_state = self.silver.table.state()
        rows_appended, results = self._unlogged_loads(log_state)
        silver_result = self.silver_result()
        gold_result = self.gold_result(silver_state.get("loaded_at"))
        progress = {
            "run": str(scheduled_at or self._clock()),
            "merges": silver_state.get("merges", 0),
        }
        if log_state.get("merges", 0) != progress["merges"]:
            results.append(silver_result)
        if results or log_state.get("run") != progress["run"]:
            self._log([*results, gold_result], **progress)
        gold_counts = (
            gold_result.measured[name]
            for name in (checks.DAILY_ROWS, checks.HOURLY_ROWS, checks.ANOMALIES)
        )
        return RunReport(
            rows_appended, silver_result.measured["silver_rows"], *gold_counts
        )

    def run_bronze(self, source_df: DataFrame) -> int:
        """Run only the Bronze stage and return the number of rows appended."""
        self._require_columns(source_df)
        self.bronze.load(source_df)
        rows_appended, results = self._unlogged_loads(self.log.draft().state)
        if results:
            self._log(results)
        return rows_appended

    def merge_bronze(self) -> None:
        """Merge pending Bronze loads into Silver."""
        last_merged = self.silver.table.draft().state.get("loads", 0)
        if pending_loads := range(
            last_merged + 1, self.bronze.table.state().get("loads", 0) + 1
        ):
            self.silver.merge(
                self.bronze.table.read(pending_loads), loads=pending_loads[-1]
            )
        else:
            self.silver.delete_keyless()

    def refresh_gold(self) -> None:
        """Bring both Gold tables up to date with Silver."""
        run_in_parallel(self._spark, self.daily.refresh, self.hourly.refresh)

    def withdraw(self, files: DataFrame, bronze: DataFrame | None = None) -> None:
        """Retract the deliveries with these ``source_file`` names from Silver and Gold.

        Affected flights revert to their best remaining report. Bronze is unchanged. Pass ``bronze``
        if Silver was merged from rows outside this lakehouse's Bronze table.
        """
        if bronze is None:
            bronze = self.bronze.table.read(
                range(1, self.silver.table.state()["loads"] + 1)
            )
        self.silver.withdraw(bronze, files)
        self.refresh_gold()

    def publish_after_gate(self, candidate: SilverCandidate, attempt: int = 1) -> None:
        """Log the checks of a rebuilt Silver table, and replace the published one if they pass.

        Otherwise, raise ``QualityGateError`` and leave the published table unchanged. The candidate
        stays in storage, so it can be revalidated with different thresholds without a rebuild.
        """
        metrics = checks.compute_silver_metrics(candidate.state["totals"])
        self.gate(self._result(checks.SILVER, metrics), attempt=attempt)
        if self.silver.table.state().get("built_at") != candidate.state["built_at"]:
            candidate.publish()

    def gate(
        self, result: StageResult, idempotency_key: str | None = None, attempt: int = 1
    ) -> None:
        """Log a stage's checks once per ``idempotency_key``, and raise if an ERROR check failed."""
        draft = self.log.draft()
        stage = result.checks[0].stage
        if idempotency_key is None or draft.state.get(stage) != idempotency_key:
            draft.append(build_check_records(self._spark, [result], attempt)).publish(
                **{stage: idempotency_key}
            )
        checks.enforce_quality_gate(result.checks)

    def bronze_result(self) -> StageResult:
        """Evaluate the quality checks for the entire Bronze table."""
        return self._result(
            checks.BRONZE, checks.compute_bronze_metrics(self._bronze_totals())
        )

    def silver_result(self) -> StageResult:
        """Evaluate the quality checks for the entire Silver table."""
        totals = self.silver.table.state().get("totals", {})
        return self._result(checks.SILVER, checks.compute_silver_metrics(totals))

    def gold_result(self, loaded_at: str | None) -> StageResult:
        """Evaluate the quality checks for both Gold tables.

        Freshness is measured from ``loaded_at``, the latest load time (``None`` if never loaded).
        """
        age = self._clock() - datetime.fromisoformat(loaded_at) if loaded_at else None
        metrics = checks.compute_gold_metrics(
            self.daily.totals() | self.hourly.totals()
        )
        metrics[checks.FRESHNESS] = (
            math.inf if age is None else age / timedelta(minutes=1)
        )
        return self._result(checks.GOLD, metrics)

    def _require_columns(self, source_df: DataFrame) -> None:
        if missing := missing_columns(source_df):
            self.gate(build_missing_columns_result(missing, self._clock()))

    def _bronze_totals(self) -> Mapping[str, int]:
        return self.bronze.table.state().get("totals", {})

    def _unlogged_loads(
        self, log_state: Mapping[str, Any]
    ) -> tuple[int, list[StageResult]]:
        """Return the count and check results of Bronze rows added since the last log entry."""
        logged_totals = log_state.get("bronze_totals", {})
        deltas = {
            name: count - logged_totals.get(name, 0)
            for name, count in self._bronze_totals().items()
        }
        metrics = checks.compute_bronze_metrics(deltas)
        row_count = metrics[checks.BRONZE_ROWS]
        return row_count, [self._result(checks.BRONZE, metrics)] if row_count else []

    def _log(self, results: list[StageResult], **progress: Any) -> None:
        """Append check results and record the log's progress in the same commit."""
        draft = self.log.draft().append(build_check_records(self._spark, results))
        draft.publish(bronze_totals=self._bronze_totals(), **progress)

    def _result(
        self, layer: checks.LayerCheckSuite, metrics: Mapping[str, float]
    ) -> StageResult:
        now = self._clock()
        return StageResult(now, now, metrics, layer.assess(metrics, self._limits))
