"""Build the records that jobs append to the quality log."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, format_string, lit, size

from tarmac.config import DEFAULT_THRESHOLDS
from tarmac.functions.clock import timestamp_ntz_literal
from tarmac.operators.checks import BRONZE, INFO, REQUIRED_COLUMNS, CheckResult
from tarmac.schemas import QUALITY_LOG_SCHEMA
from tarmac.sources.records import from_records

LOG_SCHEMA = f"{QUALITY_LOG_SCHEMA}, attempt int"
REJECTION_CHECK_NAME = "delivery_accepted"


@dataclass(frozen=True)
class StageResult:
    """Metrics and check results for one stage. ``details`` is keyed by check name."""

    started_at: datetime
    checked_at: datetime
    measured: Mapping[str, float]
    checks: list[CheckResult]
    details: Mapping[str, str] = field(default_factory=dict)


def build_missing_columns_result(
    missing_columns: list[str], now: datetime
) -> StageResult:
    """Build the result for a Bronze load that could not start because of missing columns."""
    metrics = {REQUIRED_COLUMNS: len(missing_columns)}
    details = {REQUIRED_COLUMNS: f"The source lacks: {', '.join(missing_columns)}"}
    return StageResult(
        now, now, metrics, BRONZE.assess(metrics, DEFAULT_THRESHOLDS), details
    )


def run_id(stage: str, started_at: datetime) -> str:
    """Build a run ID from the stage and its UTC start time, e.g. ``silver-20250401T004500Z``."""
    return f"{stage}-{started_at:%Y%m%dT%H%M%SZ}"


def build_check_records(
    spark: SparkSession, results: Iterable[StageResult], attempt: int = 1
) -> DataFrame:
    """Build one log record per check, in a single partition so each append writes one file."""
    records = [
        (
            run_id(check.stage, result.started_at),
            *check,
            result.details.get(check.check_name, ""),
            result.checked_at,
            attempt,
        )
        for result in results
        for check in result.checks
    ]
    return from_records(spark, records, LOG_SCHEMA).coalesce(1)


def build_rejection_records(
    rejected_files: DataFrame, started_at: datetime
) -> DataFrame:
    """Build one log record per rejected file, at INFO severity as the other files still load."""
    missing_columns = array_join("missing", ", ")
    return rejected_files.select(
        lit(run_id(BRONZE.stage, started_at)).alias("run_id"),
        lit(BRONZE.stage).alias("stage"),
        lit(REJECTION_CHECK_NAME).alias("check_name"),
        size("missing").cast("double").alias("check_value"),
        lit(0.0).alias("threshold"),
        lit(False).alias("passed"),
        lit(INFO).alias("severity"),
        format_string(
            "%s (file %d) lacks: %s", "file_name", "file_id", missing_columns
        ).alias("details"),
        timestamp_ntz_literal(started_at).alias("checked_at"),
        lit(1).alias("attempt"),
    )
