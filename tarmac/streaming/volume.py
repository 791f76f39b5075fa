"""Route volume per scheduled hour, computed from a stream of flights ordered by load time."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac.functions.clock import hour_start, timestamp_ntz_literal
from tarmac.functions.flights import ALLOWED_LATENESS, flight_date, is_delayed
from tarmac.functions.stats import sum_columns
from tarmac.schemas import ROUTE_KEY, SILVER_SCHEMA
from tarmac.session import run_in_parallel
from tarmac.sources.tables import ParquetTable
from tarmac.streaming.job import StreamJob, append_once, draft_for_batch, aggregate_once

VOLUME_COLUMNS = ("scheduled_flights", "passenger_throughput", "delayed_flights")


class HourlyVolumeStream(StreamJob):
    """Maintains running hourly totals. Late records and unscheduled flights go to a separate table.

    Lateness is based on a flight's own load time rather than a watermark, so whether it is counted
    does not depend on the other flights in its batch.
    """

    schema = SILVER_SCHEMA

    @cached_property
    def hours(self) -> ParquetTable:
        return self.table("hourly_volume", "flight_date")

    @cached_property
    def set_aside(self) -> ParquetTable:
        return self.table("flights_set_aside")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_included = self._counts()
        hourly_table = self.hours
        excluded_table = self.set_aside
        delayed_flag = is_delayed(self.limits.on_time_delay_threshold_minutes).cast(
            "int"
        )
        included_df = batch_df.filter(is_included).withColumns(
            {
                "hour_start": hour_start(col("scheduled_dep_ts")),
                "flight_date": flight_date(),
                **dict(zip(VOLUME_COLUMNS, (lit(1), col("pax_count"), delayed_flag))),
            }
        )
        run_in_parallel(
            self.spark,
            lambda: aggregate_once(
                hourly_table,
                batch_id,
                included_df,
                ("hour_start", *ROUTE_KEY),
                *sum_columns(*VOLUME_COLUMNS),
            ),
            lambda: append_once(
                excluded_table, batch_id, batch_df.filter(~is_included)
            ),
        )

    def result(self) -> DataFrame:
        """Return the volume for all hours so far, including those that are still open."""
        return self.hours.read().drop("flight_date")

    def _counts(self) -> Column:
        deadline = col("scheduled_dep_ts") + lit(ALLOWED_LATENESS)
        return (col("bronze_loaded_at") <= deadline).eqNullSafe(True)


class ClosedHourStream(HourlyVolumeStream):
    """Also appends each hour's final volume exactly once, for consumers that can't handle updates.

    An hour closes when the latest load time reaches its end plus the allowed lateness. Scheduled
    times never close an hour, so a flight is counted however early it is reported. A record with an
    on-time load timestamp that arrives after its hour has closed is excluded like any late record.
    """

    @cached_property
    def closed(self) -> ParquetTable:
        return self.table("closed_hours")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process_batch(batch_df, batch_id)
        if not (draft := draft_for_batch(self.closed, batch_id)):
            return
        start_ts = end_ts = self._closed_until()
        if max_loaded_at := batch_df.agg(F.max("bronze_loaded_at")).first()[0]:
            watermark = (max_loaded_at - ALLOWED_LATENESS).replace(
                minute=0, second=0, microsecond=0
            )
            end_ts = max(start_ts, watermark)
        hour = col("hour_start")
        closed_df = self.hours.read().filter(
            col("flight_date").between(
                timestamp_ntz_literal(start_ts).cast("date"),
                timestamp_ntz_literal(end_ts).cast("date"),
            )
            & (hour >= timestamp_ntz_literal(start_ts))
            & (hour < timestamp_ntz_literal(end_ts))
        )
        draft.append(closed_df.drop("flight_date")).publish(
            batch_id=batch_id, until=str(end_ts)
        )

    def result(self) -> DataFrame:
        """Return the final volume for closed hours."""
        return self.closed.read()

    def open_hours(self) -> DataFrame:
        """Return the running volume for hours that are still open."""
        return (
            super()
            .result()
            .filter(col("hour_start") >= timestamp_ntz_literal(self._closed_until()))
        )

    def _closed_until(self) -> datetime:
        return datetime.fromisoformat(
            self.closed.state().get("until", str(datetime.min))
        )

    def _counts(self) -> Column:
        return super()._counts() & (
            col("scheduled_dep_ts") >= timestamp_ntz_literal(self._closed_until())
        )
