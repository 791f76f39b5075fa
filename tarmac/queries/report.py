"""Queries for the BI report's visuals, whose measures are unweighted means over route-days."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import report
from tarmac.queries.history import read_flights_with_counters, route_days
from tarmac.sources.datasets import read_table


def bi_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI cards for each saved route and date filter."""
    return report.kpi_cards(
        route_days(spark, data_dir), _read_report_filters(spark, data_dir)
    )


def bi_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: the daily mean of route on-time rates for each saved route filter."""
    return report.on_time_trend(
        route_days(spark, data_dir), _read_report_filters(spark, data_dir)
    )


def bi_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: the top 15 routes by the mean of their daily average delays."""
    return report.rank_routes_by_delay(route_days(spark, data_dir))


def bi_passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger throughput by hour of day for each saved origin and date filter."""
    return report.aggregate_passengers_by_hour(
        _read_flight_volumes(spark, data_dir), _read_report_filters(spark, data_dir)
    )


def bi_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all five measures overall, by date, by origin, by route, and by date and origin."""
    return report.build_measure_cube(route_days(spark, data_dir))


def calendar_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension so that one date slicer filters both Gold tables."""
    return report.build_calendar_model(route_days(spark, data_dir))


def _read_report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_filters")


def _read_flight_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flight-level rows in place of the hourly table, since the visuals only need sums."""
    return read_flights_with_counters(spark, data_dir).withColumnRenamed(
        "pax_count", "passenger_throughput"
    )
