"""Streaming jobs that maintain the Bronze, Silver and daily Gold tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_add, lit, when

from tarmac.config import DEFAULT_THRESHOLDS, DEFAULT_TABLES, Limits
from tarmac.functions.clock import utc_now
from tarmac.functions.flights import ALLOWED_LATENESS
from tarmac.operators import alerts, deliveries, gold
from tarmac.operators.joins import join_null_safe
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.plans.run_log import build_rejection_records
from tarmac.schemas import (
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    LOAD_TIMESTAMP_COLUMNS,
    ROUTE_DAY_KEY,
)
from tarmac.session import run_in_parallel
from tarmac.sources.tables import ParquetTable
from tarmac.streaming.job import StreamJob, append_once, draft_for_batch


class LayerStream(StreamJob):
    """A job that writes to a lakehouse, located under the job's own root by default."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limits: Limits = DEFAULT_THRESHOLDS,
        database: str | None = None,
        lakehouse: IncrementalLakehouse | None = None,
    ):
        super().__init__(spark, root, limits, database)
        self.lakehouse = lakehouse or IncrementalLakehouse(spark, root, limits=limits)

    def register(self, database: str) -> None:
        super().register(database)
        self.lakehouse.register(database)


class BronzeStream(LayerStream):
    """Ingests delivered CSV files into Bronze exactly once and records all of them in a ledger."""

    schema = DELIVERY_SCHEMA

    @cached_property
    def ledger(self) -> ParquetTable:
        return self.table("deliveries", "batch_id")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the ledger first and read the outcomes back from it, so that a replayed batch
        # does not treat its own files as duplicates.
        ledger_df = self.ledger.read() if self.ledger.exists() else None
        outcomes_df = deliveries.classify_files(batch_df, ledger_df).withColumn(
            "batch_id", lit(batch_id)
        )
        append_once(self.ledger, batch_id, outcomes_df)
        outcomes_df = self.ledger.read([batch_id])

        def load_bronze() -> None:
            bronze = self.lakehouse.bronze
            is_skipped = col("outcome") != deliveries.LOADED
            if draft := draft_for_batch(bronze.table, batch_id):
                new_df = batch_df.join(
                    outcomes_df.filter(is_skipped), "file_id", "anti"
                )
                bronze.append(
                    draft,
                    deliveries.parse_deliveries(new_df),
                    "file_id",
                    batch_id=batch_id,
                )

        rejected_df = outcomes_df.filter(col("outcome") == deliveries.REFUSED)
        log_df = build_rejection_records(rejected_df, utc_now())
        run_in_parallel(
            self.spark,
            load_bronze,
            lambda: append_once(self.lakehouse.log, batch_id, log_df),
        )

    def result(self) -> DataFrame:
        """Return each file's outcome and its row count in Bronze."""
        bronze_df = self.lakehouse.bronze.table.read()
        counts_df = bronze_df.groupBy("file_id").agg(count("*").alias("bronze_rows"))
        files_df = self.ledger.read().select("file_id", "file_name", "outcome")
        return files_df.join(counts_df, "file_id", "left").fillna(0, "bronze_rows")


class RejectedFileStream(StreamJob):
    """Logs delivered files with missing columns. Runs alongside a job that ingests valid files."""

    schema = DELIVERY_SCHEMA
    checkpoint = "refusals_checkpoint"

    @cached_property
    def log(self) -> ParquetTable:
        return self.table(DEFAULT_TABLES.log)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            self.log,
            batch_id,
            build_rejection_records(deliveries.rejected_files(batch_df), utc_now()),
        )

    def result(self) -> DataFrame:
        """Return one log record per rejected file."""
        return self.log.read()


class SilverStream(LayerStream):
    """Upserts the best record per flight into Silver, handling late and out-of-order reports."""

    schema = FEED_SCHEMA

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumnRenamed("delivered_at", "bronze_loaded_at")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if draft_for_batch(self.lakehouse.silver.table, batch_id):
            self.lakehouse.silver.merge(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the Silver table with each flight's report count."""
        flights_df = self.lakehouse.silver.flights()
        return flights_df.select(
            *flights_df.drop(*LOAD_TIMESTAMP_COLUMNS, "reports").columns, "reports"
        )


class GoldDailyStream(SilverStream):
    """Updates Silver, then refreshes the affected routes in the daily table after each batch."""

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process_batch(batch_df, batch_id)
        self.lakehouse.daily.refresh()

    def result(self) -> DataFrame:
        """Return the daily Gold table."""
        return self.lakehouse.daily.rows().select(*gold.DAILY_COLUMNS)


class ProvisionalAnomalyStream(GoldDailyStream):
    """Raises and withdraws route-day alerts as reports and corrections change the scores."""

    @cached_property
    def events(self) -> ParquetTable:
        return self.table("alert_events")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process_batch(batch_df, batch_id)
        if not (draft := draft_for_batch(self.events, batch_id)):
            return
        daily_df = self.lakehouse.daily.rows()
        flagged_df = draft.replace_side("standing", alerts.filter_anomalies(daily_df))
        active_df = (
            self.events.read_side("standing")
            if self.events.exists()
            else flagged_df.limit(0)
        )
        raised_df = join_null_safe(
            flagged_df, active_df.select(*ROUTE_DAY_KEY), ROUTE_DAY_KEY, "anti"
        )
        cleared_keys_df = active_df.select(*ROUTE_DAY_KEY).subtract(
            flagged_df.select(*ROUTE_DAY_KEY)
        )
        withdrawn_df = join_null_safe(cleared_keys_df, daily_df, ROUTE_DAY_KEY, "left")

        as_of = lit(self.lakehouse.silver.table.state()["watermark"]).cast(
            "timestamp_ntz"
        )
        day_end = date_add("flight_date", 1).cast("timestamp_ntz")
        is_final = (as_of >= day_end + lit(ALLOWED_LATENESS)).eqNullSafe(True)
        events_df = raised_df.unionByName(withdrawn_df).select(
            lit(batch_id + 1).alias("batch_no"),
            as_of.alias("as_of"),
            *ROUTE_DAY_KEY,
            when(col("delay_anomaly_flag"), "raised")
            .otherwise("withdrawn")
            .alias("event"),
            coalesce("operated_flights", lit(0)).alias("operated_flights"),
            "avg_delay_min",
            coalesce("delay_z_score", lit(0.0)).alias("delay_z_score"),
            (~is_final).alias("provisional"),
        )
        draft.append(events_df).publish(batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return all alert events so far. Each ``event`` is either ``raised`` or ``withdrawn``.

        ``as_of`` is the latest delivery time seen when the event was emitted. An event is
        ``provisional`` if reports for its day were still expected at that time. The alerts whose
        latest event is ``raised`` are exactly the flagged rows of the daily table.
        """
        return self.events.read()
