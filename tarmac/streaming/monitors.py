"""Streaming monitors for data quality, delays and disruptions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    isnull,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.flights import has_flight_id, is_operated
from tarmac.operators import checks, gold, sessions
from tarmac.operators.joins import join_null_safe
from tarmac.operators.scores import MIN_SAMPLE_SIZE
from tarmac.operators.silver import clean_and_cast
from tarmac.schemas import BRONZE_SCHEMA, KEY_COLUMNS, ROUTE_KEY
from tarmac.session import SHUFFLE_PARTITIONS, session_setting
from tarmac.sources.tables import ParquetTable, upsert_rows
from tarmac.streaming.job import StreamJob, draft_for_batch, merge_once


class QualityMonitorStream(StreamJob):
    """Tracks Bronze blank rates per delivery day. A failed check does not stop the stream.

    Running totals are kept in Spark's state store. Each task pre-aggregates its rows, so the state
    is small and needs few ``state_partitions``. That number is fixed when the job first starts.
    """

    schema = "flight_id string, origin string, dest string, delivered_at timestamp_ntz"
    output_mode = "update"
    state_partitions = 2

    @cached_property
    def days(self) -> ParquetTable:
        return self.table("daily_quality", "delivery_month")

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        with session_setting(self.spark, SHUFFLE_PARTITIONS, self.state_partitions):
            return super().start(stream, **trigger)

    def transform(self, stream: DataFrame) -> DataFrame:
        delivery_date = col("delivered_at").cast("date").alias("delivery_date")
        metrics_df = checks.BRONZE.measure(stream, delivery_date)
        return metrics_df.select(
            "delivery_date",
            col(checks.BRONZE_ROWS).alias("row_count"),
            *checks.BLANK_RATE_CHECKS.values(),
            checks.BRONZE.all_pass(metrics_df, self.limits).alias("passed"),
            trunc("delivery_date", "month").alias("delivery_month"),
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not draft_for_batch(self.days, batch_id):
            # An already committed batch must still be evaluated so that Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
        merge_once(
            self.days,
            batch_id,
            batch_df,
            lambda existing, new: upsert_rows(existing, new, ["delivery_date"], new),
        )

    def result(self) -> DataFrame:
        """Return the quality metrics for every delivery day so far."""
        return self.days.read().drop("delivery_month")


class DelayAlertStream(StreamJob):
    """Alerts on delays far above the route's historical baseline, once per flight and route.

    Call ``learn_baselines`` before the first start. Later corrections do not withdraw alerts.
    """

    schema = BRONZE_SCHEMA

    @cached_property
    def baselines(self) -> ParquetTable:
        return self.table("route_baselines")

    @cached_property
    def alerts(self) -> ParquetTable:
        return self.table("delay_alerts", "filed_on")

    def learn_baselines(self, history_df: DataFrame) -> None:
        """Store each route's delay mean and standard deviation, effective from the next start."""
        by_route = history_df.filter(is_operated()).groupBy(*ROUTE_KEY)
        is_usable = (count("*") >= MIN_SAMPLE_SIZE) & (
            F.min("delay_min") < F.max("delay_min")
        )
        baselines_df = by_route.agg(
            avg("delay_min").alias("mean"),
            when(is_usable, stddev_samp("delay_min")).alias("deviation"),
        )
        self.baselines.draft().replace(
            baselines_df.dropna(subset="deviation")
        ).publish()

    def transform(self, stream: DataFrame) -> DataFrame:
        reports_df = clean_and_cast(stream).filter(has_flight_id() & is_operated())
        z_score = try_divide(col("delay_min") - col("mean"), "deviation")
        scored_df = reports_df.join(self.baselines.read(), list(ROUTE_KEY)).select(
            *KEY_COLUMNS,
            col("bronze_loaded_at").alias("first_alert_at"),
            col("delay_min").alias("max_delay_min"),
            F.round(z_score, gold.SCORE_DECIMALS).alias("z_score"),
        )
        return scored_df.filter(col("z_score") >= self.limits.z_score_threshold)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_alert_at = F.min("first_alert_at").alias("first_alert_at")
        max_exprs = [F.max(name).alias(name) for name in ("max_delay_min", "z_score")]

        def aggregate(df: DataFrame, *extra_keys: str) -> DataFrame:
            return df.groupBy(*KEY_COLUMNS, *extra_keys).agg(first_alert_at, *max_exprs)

        # An existing alert stays in the date partition it was first written to.
        new_df = aggregate(batch_df)
        filed_on = col("first_alert_at").cast("date")
        if self.alerts.exists():
            existing_df = self.alerts.read().select(
                *KEY_COLUMNS, struct("filed_on").alias("known")
            )
            new_df = join_null_safe(new_df, existing_df, KEY_COLUMNS, "left")
            filed_on = when(isnull("known"), filed_on).otherwise(col("known.filed_on"))
        new_df = new_df.withColumn("filed_on", filed_on).drop("known")
        merge_once(
            self.alerts,
            batch_id,
            new_df,
            lambda existing, new: aggregate(existing.unionByName(new), "filed_on"),
        )

    def result(self) -> DataFrame:
        """Return all alerts so far, each with its first alert time and maximum delay."""
        return self.alerts.read().drop("filed_on")


class DisruptionSessionStream(StreamJob):
    """Sessionizes cancellations and long delays per airport. Late data may merge two sessions.

    ``session_window`` would have to either drop late-arriving flights or keep every session in
    memory.
    """

    schema = "origin string, scheduled_dep_ts timestamp_ntz, delay_min int, status string, pax_count int"

    @cached_property
    def sessions(self) -> ParquetTable:
        return self.table("disruption_sessions", "first_date")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_df = sessions.build_partial_sessions(batch_df)
        existing_df = None
        if draft_for_batch(self.sessions, batch_id) and self.sessions.exists():
            # Spark can skip old session files with a date filter, but not a ``timestamp_ntz`` one.
            cutoff_date = partial_df.agg(
                date_sub(F.min("first_dep_ts").cast("date"), 1)
            ).scalar()
            existing_df = (
                self.sessions.read()
                .filter(col("last_date") >= cutoff_date)
                .select(*partial_df.columns)
            )
        updates_df = sessions.compute_session_upserts(
            partial_df, existing_df
        ).withColumns(
            {
                f"{prefix}_date": col(f"{prefix}_dep_ts").cast("date")
                for prefix in ("first", "last")
            }
        )

        def upsert_sessions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return upsert_rows(
                target_df,
                source_df.filter(col("flights") > 0),
                sessions.SESSION_KEY,
                source_df,
            )

        merge_once(self.sessions, batch_id, updates_df, upsert_sessions)

    def result(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return self.sessions.read().drop("first_date", "last_date")
