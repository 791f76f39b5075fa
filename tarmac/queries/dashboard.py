"""Dashboard queries: flight-weighted metrics, saved filters and the nested JSON model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, lit, posexplode

from tarmac.operators import selections, summaries
from tarmac.operators.ordering import with_rank
from tarmac.plans.dashboard import (
    SUMMARY_FILE,
    build_dashboard_model,
    publish_from_gold,
    read_published,
)
from tarmac.plans.medallion import run_folder_pipeline
from tarmac.queries.history import read_flights_with_counters, route_days
from tarmac.queries.loads import closed_gate_reported, feed_as_csv
from tarmac.sources.datasets import read_table, table_path
from tarmac.sources.records import from_records
from tarmac.sources.scratch import scoped_scratch_folder, create_scratch_folder
from tarmac.sources.stores import FolderStore

MODEL_SUMMARY_TYPES = {
    "first_date": "date",
    "last_date": "date",
    "days": "bigint",
    "routes": "bigint",
    "scheduled_flights": "bigint",
    "operated_flights": "bigint",
    "cancelled_flights": "bigint",
    "on_time_flights": "bigint",
    "passenger_count": "bigint",
    "avg_delay_min": "double",
    "on_time_pct": "double",
    "cancellation_rate": "double",
    "bronze_rows": "bigint",
    "silver_rows": "bigint",
    "gold_daily_rows": "bigint",
    "gold_hourly_rows": "bigint",
    "route_trend_points": "bigint",
    "anomalies": "bigint",
    "checks_passed": "bigint",
}
ENTRY_COLUMNS = (
    "section",
    "origin",
    "dest",
    "position",
    "route",
    "flight_date",
    *summaries.FLIGHT_COUNT_COLUMNS,
    "passenger_count",
    "avg_delay_min",
    "on_time_pct",
    "cancellation_rate",
    "delay_z_score",
)


def dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's nested JSON model from the feed and return a single summary row."""
    feed_path = table_path(data_dir, "flight_feed")
    model = build_dashboard_model(
        spark, feed_path, create_scratch_folder(spark, "dashboard")
    )
    metrics = model.kpis | model.counts
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MODEL_SUMMARY_TYPES.items()
    )
    return from_records(
        spark, [[metrics[name] for name in MODEL_SUMMARY_TYPES]], schema
    )


def dashboard_publish_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, publish the model from stored Gold, and return the published entries."""
    output_dir = create_scratch_folder(spark, "dashboard")
    with scoped_scratch_folder(spark, "lakehouse") as root:
        with feed_as_csv(spark, data_dir) as config, closed_gate_reported():
            run_folder_pipeline(
                spark, config.source_csv_path, root, report=lambda counts: None
            )
        publish_from_gold(FolderStore(spark, root), output_dir)

    read_section = partial(read_published, spark, output_dir)
    trend_points = read_section("route_trends").select(
        "*", posexplode("trend").alias("index", "point")
    )
    sections = {
        "network_kpis": read_section(SUMMARY_FILE).select(
            "kpis.*", lit(1).alias("position")
        ),
        "on_time_trend": with_rank(
            read_section("trend"), [asc("flight_date")], "position"
        ),
        "route_summary": read_section("routes").withColumnRenamed(
            "delay_rank", "position"
        ),
        "anomaly_alerts": read_section("anomalies").withColumnRenamed(
            "alert_rank", "position"
        ),
        "route_trends": trend_points.selectExpr(
            "origin", "dest", "route", "index + 1 AS position", "point.*"
        ),
    }
    labeled_sections = (
        df.withColumn("section", lit(name)) for name, df in sections.items()
    )
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_sections
    )
    return entries.select(*ENTRY_COLUMNS)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide KPIs along with date and route coverage."""
    return summaries.network_kpis(read_flights_with_counters(spark, data_dir))


def on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide daily on-time rate."""
    return summaries.on_time_trend(read_flights_with_counters(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, mean delay, and on-time and cancellation rates per route, ranked by delay."""
    return summaries.route_summary(read_flights_with_counters(spark, data_dir))


def top_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the highest mean delay per operated flight."""
    return summaries.top_delay_routes(read_flights_with_counters(spark, data_dir))


def route_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each route's daily on-time rates into an array sorted by date."""
    return summaries.route_trends(read_flights_with_counters(spark, data_dir))


def rolling_route_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's rolling on-time rate for the current and prior seven-day windows."""
    return summaries.compute_rolling_on_time(
        read_flights_with_counters(spark, data_dir)
    )


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route service gaps of a week or more, indicating paused service or lost deliveries."""
    return summaries.find_service_gaps(read_flights_with_counters(spark, data_dir))


def route_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs, trend length and alert count for each saved route filter."""
    filters = read_table(spark, data_dir, "report_filters")
    return selections.compute_selected_route_kpis(route_days(spark, data_dir), filters)


def anomaly_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 18 alerts matching each saved filter's route and search text."""
    filters = read_table(spark, data_dir, "report_filters")
    return selections.search_alerts(route_days(spark, data_dir), filters)
