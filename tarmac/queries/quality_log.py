"""Reports on the quality log of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import quality_log
from tarmac.sources.datasets import read_table


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that failed a quality gate, with their failed checks."""
    return quality_log.failed_runs(_log(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check pass rates by day and stage, with subtotals and a grand total."""
    return quality_log.scorecard(_log(spark, data_dir))


def quality_check_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result of each check, with its display name and type."""
    return quality_log.latest_results(_log(spark, data_dir))


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures for each check, with their recovery times."""
    return quality_log.failure_streaks(_log(spark, data_dir))


def quality_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each check's daily mean with the prior 7 days to detect drift before a gate fails."""
    return quality_log.metric_drift(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_history")
