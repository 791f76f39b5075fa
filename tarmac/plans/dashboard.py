"""Export dashboard data as JSON, from stored Gold tables or directly from the raw reports.

The output folder contains ``summary.json`` with ``kpis``, ``counts`` and ``checks``, plus a JSON
Lines folder for each unbounded list: ``trend`` (sorted by date), ``routes`` (by delay rank),
``route_trends`` (by label) and ``anomalies`` (by rank). Each file can be parsed independently, and
reading a list's files in name order preserves its sort order. Failed checks are reported but do
not block publishing. Publishing overwrites the previous model.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, concat_ws, lit, max_by, struct

from tarmac.config import DEFAULT_THRESHOLDS, DEFAULT_TABLES, Limits, TableNames
from tarmac.operators import alerts, checks, summaries
from tarmac.operators.checks import CheckResult
from tarmac.operators.preview import Preview
from tarmac.operators.quality_log import display_type
from tarmac.session import run_in_parallel
from tarmac.sources.csv import read_csv
from tarmac.sources.publishing import PublishedFolder
from tarmac.sources.records import from_records
from tarmac.sources.scratch import workspace
from tarmac.sources.stores import TableStore

SUMMARY_FILE = "summary.json"
JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}
_ROUTE_SCHEMA = "origin string, dest string, route string"
_TREND_POINT_SCHEMA = "flight_date date, on_time_pct double"
_KPI_SCHEMA = (
    "scheduled_flights bigint, operated_flights bigint, cancelled_flights bigint, "
    "on_time_flights bigint, passenger_count bigint, avg_delay_min double, on_time_pct double, "
    "cancellation_rate double"
)
# Client-facing schema of each model section. The summary schema covers only the KPIs.
SCHEMAS = {
    SUMMARY_FILE: f"kpis struct<{_KPI_SCHEMA}>",
    "trend": f"{_TREND_POINT_SCHEMA}, operated_flights bigint, on_time_flights bigint",
    "routes": f"{_ROUTE_SCHEMA}, {_KPI_SCHEMA}, delay_rank bigint",
    "route_trends": f"{_ROUTE_SCHEMA}, points int, trend array<struct<{_TREND_POINT_SCHEMA}>>",
    "anomalies": (
        f"flight_date date, {_ROUTE_SCHEMA}, avg_delay_min double, delay_z_score double, "
        "cancellation_rate double, scheduled_flights bigint, alert_rank bigint"
    ),
}
LIST_SECTIONS: dict[str, tuple[Callable[[DataFrame], DataFrame], Sequence[str]]] = {
    "trend": (summaries.on_time_trend, ["flight_date"]),
    "routes": (summaries.route_summary, ["delay_rank"]),
    "route_trends": (summaries.route_trends, ["route", "origin"]),
    "anomalies": (alerts.ranked_alerts, ["alert_rank"]),
}


class DashboardModel(NamedTuple):
    """The KPIs and counts of a published dashboard model."""

    kpis: dict[str, Any]
    counts: dict[str, int]


def publish_from_gold(
    store: TableStore, output_path: str, tables: TableNames = DEFAULT_TABLES
) -> DashboardModel:
    """Publish from the daily Gold table and the latest logged checks, without scanning flights."""
    check_ids = [
        f"{layer.stage}.{rule.name}" for layer in checks.LAYERS for rule in layer.rules
    ]
    pos = array_position(lit(check_ids), concat_ws(".", "stage", "check_name")).alias(
        "place"
    )
    latest_check = max_by(struct(*CheckResult._fields), struct("checked_at", "attempt"))
    latest_rows = (
        store.read(tables.log).filter(pos > 0).groupBy(pos).agg(latest_check).collect()
    )
    check_results = [CheckResult(*record) for _, record in sorted(latest_rows)]
    return _publish(store.read(tables.daily), check_results, output_path)


def build_dashboard_model(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    **source_options: str,
) -> DashboardModel:
    """Publish from one scan of raw reports: Parquet if the path ends in ``.parquet``, else CSV."""
    if input_path.rstrip("/").endswith(".parquet"):
        preview = Preview(spark.read.parquet(input_path), limits)
    else:
        preview = Preview(read_csv(spark, input_path, **source_options), limits)
    observation = Observation()
    observed_df = preview.days.observe(observation, *preview.measures())
    with workspace(spark, "route-days") as materialize:
        daily_df = materialize(
            observed_df.filter(preview.is_gold_row()).drop(*preview.tallies)
        )
        check_results = [
            check
            for layer in checks.LAYERS
            for check in layer.assess(observation.get[layer.stage].asDict(), limits)
        ]
        return _publish(daily_df, check_results, output_path)


def read_published(spark: SparkSession, path: str, part: str) -> DataFrame:
    """Read one section of a published model using its client-facing schema in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[part]).options(**JSON_OPTIONS, mode="FAILFAST")
    return reader.json(f"{path}/{part}")


def _publish(
    daily_df: DataFrame, check_results: Sequence[CheckResult], output_path: str
) -> DashboardModel:
    folder = PublishedFolder(daily_df.sparkSession, output_path)
    base_version, staging_dir = folder.begin()

    def make_writer(section: str) -> Callable[[], None]:
        transform, sort_cols = LIST_SECTIONS[section]
        path = f"{folder.files.path}/{staging_dir}/{section}"
        return (
            lambda: transform(daily_df)
            .orderBy(*sort_cols)
            .write.options(**JSON_OPTIONS)
            .json(path)
        )

    kpis, trend_point_count, *_ = run_in_parallel(
        daily_df.sparkSession,
        lambda: summaries.network_kpis(daily_df).first().asDict(),
        daily_df.filter(summaries.is_trend_point()).count,
        *map(make_writer, LIST_SECTIONS),
    )
    metrics = {check.check_name: check.check_value for check in check_results}
    counts = {
        "bronze_rows": int(metrics[checks.BRONZE_ROWS]),
        "silver_rows": kpis["scheduled_flights"],
        "gold_daily_rows": int(metrics[checks.DAILY_ROWS]),
        "gold_hourly_rows": int(metrics[checks.HOURLY_ROWS]),
        "anomalies": int(metrics[checks.ANOMALIES]),
        "route_trend_points": trend_point_count,
        "checks_passed": sum(check.passed for check in check_results),
    }
    summary = {
        "kpis": kpis,
        "counts": counts,
        "checks": _format_checks_for_display(daily_df.sparkSession, check_results),
    }
    folder.files.create_text(
        f"{staging_dir}/{SUMMARY_FILE}", json.dumps(summary, default=str)
    )
    folder.publish(
        base_version,
        staging_dir,
        list(SCHEMAS),
        list(filter(folder.files.has, SCHEMAS)),
        {},
    )
    return DashboardModel(kpis, counts)


def _format_checks_for_display(
    spark: SparkSession, check_results: Sequence[CheckResult]
) -> list[Mapping[str, Any]]:
    """Convert check results to dicts with a display type, replacing non-finite values with null.

    JSON cannot represent infinity, which is the age of a table that has never been loaded.
    """
    schema = (
        "layer string, check_name string, check_value double, threshold double, passed boolean, "
        "severity string"
    )
    json_safe_results = [
        check if math.isfinite(check.check_value) else check._replace(check_value=None)
        for check in check_results
    ]
    display_df = from_records(spark, json_safe_results, schema).withColumn(
        "display_type", display_type()
    )
    return [row.asDict() for row in display_df.collect()]
