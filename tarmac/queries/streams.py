"""Streaming queries, each backfilled from a stored table in several batches with a restart."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile, unix_date

from tarmac.functions.clock import EPOCH
from tarmac.sources.datasets import read_flights, read_table
from tarmac.sources.scratch import create_scratch_folder
from tarmac.streaming import layers, monitors, volume
from tarmac.streaming.replay import replay


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving CSV files into Bronze exactly once and return each file's outcome."""
    job = layers.BronzeStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "flight_files"), "delivered_at")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of reports into Silver and return the final table."""
    job = layers.SilverStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "flight_feed"), "delivered_at")


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily Gold table from reports and corrections and return the final table."""
    job = layers.GoldDailyStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "flight_feed"), "delivered_at")


def stream_provisional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract route-day alerts as reports arrive and return all alert events.

    Most of the feed is backfilled in bulk. One day near the end is replayed in four-hour batches.
    """
    job = layers.ProvisionalAnomalyStream(spark, create_scratch_folder(spark, "stream"))
    feed_df = read_table(spark, data_dir, "flight_feed")
    epoch_day = unix_date(col("delivered_at").cast("date"))
    day_start = EPOCH + timedelta(
        days=int(feed_df.agg(percentile(epoch_day, 0.9)).first()[0] or 0)
    )
    batch_boundaries = [day_start + timedelta(hours=hour) for hour in range(8, 24, 4)]
    return replay(job, feed_df, "delivered_at", batch_boundaries)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate route volume by scheduled hour, excluding flights loaded over 48 hours late."""
    job = volume.HourlyVolumeStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_flights(spark, data_dir), "bronze_loaded_at")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's route volume once, when the latest load time is 48 hours past its end."""
    job = volume.ClosedHourStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_flights(spark, data_dir), "bronze_loaded_at")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blank-key checks per delivery date to catch failures that the overall rates hide."""
    job = monitors.QualityMonitorStream(spark, create_scratch_folder(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "flight_feed"), "delivered_at")


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming reports whose delay is far above their route's historical baseline."""
    job = monitors.DelayAlertStream(spark, create_scratch_folder(spark, "stream"))
    job.learn_baselines(read_flights(spark, data_dir))
    return replay(
        job, read_table(spark, data_dir, "flight_updates"), "bronze_loaded_at"
    )


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize cancellations and long delays by departure airport."""
    job = monitors.DisruptionSessionStream(
        spark, create_scratch_folder(spark, "stream")
    )
    return replay(job, read_flights(spark, data_dir), "bronze_loaded_at")
