"""Delay anomaly queries: alerts, drill-downs and alternative route-day scoring methods."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import alerts, network, scores
from tarmac.queries.history import route_days
from tarmac.sources.datasets import read_flights


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all route-days with an anomalous average delay, ranked by absolute z-score."""
    return alerts.ranked_alerts(route_days(spark, data_dir))


def top_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most anomalous route-days for initial triage of a load."""
    return alerts.top_alerts(route_days(spark, data_dir))


def route_attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four anomalous days per route by absolute z-score."""
    return alerts.top_alerts_per_route(route_days(spark, data_dir))


def anomaly_flight_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing flights for each alert."""
    return alerts.top_contributing_flights(
        route_days(spark, data_dir), read_flights(spark, data_dir)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each route's consecutive anomalous days into episodes, one alert per disruption."""
    return alerts.merge_consecutive_alerts(route_days(spark, data_dir))


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's anomalously late routes into connected components via shared airports."""
    return network.find_disruption_clusters(route_days(spark, data_dir))


def route_zscore_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores from unrounded daily means and mark anomaly flags that differ from Gold."""
    return scores.compute_unrounded_z_scores(route_days(spark, data_dir))


def trailing_route_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point-in-time z-score for each route-day against the preceding 28 days."""
    return scores.compute_trailing_z_scores(route_days(spark, data_dir))


def robust_route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by median absolute deviation (MAD), so one outlier cannot mask others."""
    return scores.detect_mad_anomalies(route_days(spark, data_dir))


def clipped_route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by sigma clipping, excluding already flagged days on each iteration."""
    return scores.detect_sigma_clipped_anomalies(route_days(spark, data_dir))


def route_delay_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each route's daily delays to identify worsening routes."""
    return scores.fit_delay_trends(route_days(spark, data_dir))
