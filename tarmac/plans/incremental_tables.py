"""Incrementally maintained Bronze, Silver and Gold tables.

Each table is a plain partitioned Parquet folder, and each step rewrites only the affected
partitions. Data and progress are committed together, so an interrupted step can be retried without
losing or duplicating work. Each table also stores running ``totals`` of its layer's quality
counters, so table-wide checks don't need a scan.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, pmod, struct, when

from tarmac.config import DEFAULT_THRESHOLDS, Limits
from tarmac.functions.clock import timestamp_ntz_literal, utc_now
from tarmac.functions.flights import flight_date
from tarmac.functions.stats import sum_columns, total
from tarmac.operators import checks, gold, merge
from tarmac.operators.bronze import bronze_rows
from tarmac.operators.joins import join_null_safe
from tarmac.operators.silver import clean_and_cast, with_delay_classes
from tarmac.schemas import (
    BRONZE_SCHEMA,
    ROUTE_KEY,
    ROUTE_DAY_KEY,
    ROUTE_HOUR_KEY,
    SILVER_COLUMNS,
)
from tarmac.session import (
    REPORTS_PER_SORT,
    run_in_parallel,
    small_splits,
    scale_shuffle_partitions,
)
from tarmac.sources import csv
from tarmac.sources.records import from_records
from tarmac.sources.scratch import Materializer, workspace
from tarmac.sources.tables import (
    Draft,
    ParquetTable,
    PartitionGroup,
    rebalance_by_partition,
    collect_partition_values,
    get_observed_partition_values,
    group_partitions,
    upsert_rows,
)

Clock = Callable[[], datetime]
State = Mapping[str, Any]

# Changing this triggers a full rebuild of every daily table on its next refresh.
ROUTE_BUCKETS = 16


def watermark(state: State) -> datetime | None:
    """Return the latest arrival time that a table has ingested, if any."""
    value = state.get("watermark")
    return datetime.fromisoformat(value) if value else None


class IncrementalBronze:
    """An append-only Bronze table, partitioned by load number."""

    def __init__(self, spark: SparkSession, path: str, clock: Clock = utc_now):
        self.table = ParquetTable(spark, path, "load_no")
        self._clock = clock

    def load(self, source_df: DataFrame) -> int:
        """Append any new source rows and return the number appended.

        For a folder read by ``read_csv``, load every file not yet recorded as ingested, regardless
        of its timestamp. For a table, load the rows whose ``delivered_at`` is after the watermark.
        """
        draft = self.table.draft()
        if csv.FILE_PATH_COLUMN not in source_df.columns:
            new_df = _filter_after_watermark(source_df, "delivered_at", draft.state)
            return 0 if new_df.isEmpty() else self.append(draft, new_df, "delivered_at")
        files = csv.list_source_files(source_df)
        if "loads" in draft.state:
            files = files.join(
                self.table.read_side("files"), csv.FILE_PATH_COLUMN, "anti"
            )
        # Safe to collect: the driver already holds these paths to plan the scan.
        if not (paths := files.collect()):
            return 0
        draft.append_side(
            "files",
            from_records(self.table.spark, paths, f"{csv.FILE_PATH_COLUMN} string"),
        )
        is_new = col(csv.FILE_PATH_COLUMN).isin([path for [path] in paths])
        return self.append(draft, source_df.filter(is_new))

    def append(
        self, draft: Draft, reports: DataFrame, *passthrough_cols: str, **progress: Any
    ) -> int:
        """Publish reports as the next load with the caller's ``progress``; return the row count."""
        load_no = draft.state.get("loads", 0) + 1
        loaded_at = self._clock()
        delta_exprs = [total(name).alias(name) for name in checks.BRONZE.tallies()]
        arrival_col = (
            "delivered_at" if "delivered_at" in passthrough_cols else lit(None)
        )
        observed_df, observation = checks.BRONZE.observe(
            bronze_rows(reports, loaded_at, *passthrough_cols),
            struct(*delta_exprs).alias("growth"),
            F.max(arrival_col).cast("string").alias("watermark"),
        )
        draft.append(observed_df.withColumn("load_no", lit(load_no)))
        rows_appended = observation.get[checks.BRONZE_ROWS]
        load_metadata = {"loaded_at": str(loaded_at)} if rows_appended else {}
        draft.publish(
            loads=load_no,
            **_advance_state(draft.state, observation.get),
            **load_metadata,
            **progress,
        )
        return rows_appended


class SilverCandidate(NamedTuple):
    """Staged Silver records and their metrics, not yet visible to readers."""

    draft: Draft
    state: State

    def publish(self, **progress: Any) -> None:
        """Commit the staged records together with the caller's ``progress``."""
        self.draft.publish(**self.state, **progress)


class IncrementalSilver:
    """A Silver table partitioned by ``flight_date``, with upserts and per-flight report counts.

    Side tables hold the ``deleted`` flights (see ``merge``), the ``changes`` from each numbered
    merge for Gold to consume, and the ``withdrawn`` files. ``built_at`` in the table state changes
    only when all flights are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_THRESHOLDS,
        clock: Clock = utc_now,
    ):
        self.table = ParquetTable(spark, path, "flight_date")
        self.limits = limits
        self._spark, self._clock = spark, clock

    def flights(self) -> DataFrame:
        """Read the Silver table."""
        return self.table.read()

    def changes(self, merges: range) -> DataFrame:
        """Read the change sets of the given merges, as produced by ``merge.merge_reports``."""
        return self.table.read_side("changes", "merge_no", merges)

    def adopt(self, flights_df: DataFrame, loaded_until: datetime) -> None:
        """Bootstrap the table by copying another Silver table's flights as is."""
        draft = self.table.draft()
        observation = Observation()
        partitioned_df = rebalance_by_partition(
            flights_df.withColumn("flight_date", flight_date()), "flight_date"
        )
        any_missing_keys = bool_or(merge.has_missing_keys()).alias("keyless")
        observed_df = merge.with_merge_metadata(partitioned_df).observe(
            observation, _count_deltas(), any_missing_keys
        )
        with small_splits(flights_df.sparkSession):
            draft.replace(self._as_rows(observed_df))
        draft.replace_side(
            "deleted", self._as_rows(merge.with_merge_metadata(flights_df.limit(0)))
        )
        draft.publish(
            merges=draft.state.get("merges", 0),
            totals=observation.get["growth"].asDict(),
            keyless=observation.get["keyless"],
            on_time_minutes=self.limits.on_time_delay_threshold_minutes,
            watermark=str(loaded_until),
            loaded_at=str(loaded_until),
            built_at=str(utc_now()),
        )

    def merge_new(self, bronze: DataFrame) -> None:
        """Merge the Bronze rows loaded after the watermark. This is idempotent."""
        state = self.table.draft().state
        new_df = _filter_after_watermark(bronze, "bronze_loaded_at", state)
        if state.get("keyless", True) or not new_df.isEmpty():
            self.merge(new_df)

    def merge(self, bronze: DataFrame, **progress: Any) -> None:
        """Upsert Bronze rows, and publish them with the watermark and the caller's ``progress``."""
        draft = self.table.draft()
        self._merged(draft, bronze, draft.state).publish(**progress)

    def delete_keyless(self) -> None:
        """Delete bootstrapped flights with missing keys, without waiting for the first merge."""
        if self.table.draft().state.get("keyless"):
            self.merge(from_records(self._spark, [], BRONZE_SCHEMA))

    def rebuild(self, bronze: DataFrame) -> SilverCandidate:
        """Stage a full rebuild of Silver without publishing it; see ``publish_after_gate``."""
        return self._merged(self.table.draft(), bronze, {})

    def withdraw(self, bronze: DataFrame, files: DataFrame) -> None:
        """Retract reports with the given ``source_file`` names and exclude them from later merges.

        ``bronze`` must contain every row merged so far. Withdrawing a file again is a no-op.
        """
        draft = self.table.draft()
        files = self._not_withdrawn(
            files.select("source_file").dropna().distinct(), draft.state
        )
        if files.isEmpty():
            return
        files = draft.append_side("withdrawn", files)
        typed_df = self._not_withdrawn(clean_and_cast(bronze), draft.state)
        matched_ids = (
            typed_df.join(files, "source_file", "semi").select("flight_id").distinct()
        )
        affected_ids = draft.replace_side("last_repaired", matched_ids)
        reports_df = join_null_safe(typed_df, affected_ids, ["flight_id"], "semi")
        with self._working_on(bronze) as materialize:
            stored_df = self._contested(affected_ids, draft.state, materialize)
            recomputed_df = merge.recompute_flights(
                stored_df, reports_df.join(files, "source_file", "anti")
            )
            self._stage(draft, recomputed_df, draft.state).publish(has_withdrawn=True)

    @contextmanager
    def _working_on(self, bronze: DataFrame) -> Iterator[Materializer]:
        with (
            small_splits(self._spark),
            small_splits(bronze.sparkSession),
            workspace(self._spark, "contested") as materialize,
        ):
            yield materialize

    def _merged(
        self, draft: Draft, bronze: DataFrame, before: State
    ) -> SilverCandidate:
        with self._working_on(bronze) as materialize:
            report_count = bronze.count()
            typed_df = clean_and_cast(
                scale_shuffle_partitions(bronze, report_count, REPORTS_PER_SORT)
            )
            typed_df = self._not_withdrawn(typed_df, draft.state)
            stored_df = self._contested(typed_df, before, materialize, report_count)
            return self._stage(draft, merge.merge_reports(stored_df, typed_df), before)

    def _not_withdrawn(self, df: DataFrame, state: State) -> DataFrame:
        if not state.get("has_withdrawn"):
            return df
        return df.join(self.table.read_side("withdrawn"), "source_file", "anti")

    def _contested(
        self,
        typed_df: DataFrame,
        state: State,
        materialize: Materializer,
        max_new_flights: int = 0,
    ) -> DataFrame:
        """Return the stored flights to re-evaluate for a batch adding up to ``max_new_flights``.

        Only keys are shuffled to find them. The full rows are then read from their date partitions.
        """
        if "merges" not in state:
            return from_records(self._spark, [], merge.STORED_SCHEMA)
        active_df = _to_storage_schema(self.table.read(), deleted=False)
        stored_df = active_df.unionByName(
            _to_storage_schema(self.table.read_side("deleted"), deleted=True)
        )
        scaled_df = scale_shuffle_partitions(
            stored_df, state["totals"]["silver_rows"] + max_new_flights
        )
        keys = materialize(merge.contested_keys(scaled_df, typed_df))
        reported_keys = keys.filter("reported")
        affected_dfs = (
            materialize(
                merge.contested(
                    group.of(scaled_df), group.keys(reported_keys, ["flight_id"])
                )
            )
            for group in group_partitions(keys, "flight_date", ["flight_id"])
        )
        return reduce(
            lambda left, right: left.unionByName(right),
            affected_dfs,
            stored_df.limit(0),
        )

    def _stage(
        self, draft: Draft, merged_df: DataFrame, before: State
    ) -> SilverCandidate:
        """Write and apply the change set, starting from an empty table if ``before`` is empty."""
        merge_no = draft.state.get("merges", 0) + 1
        observation = Observation()
        old_date = col("previous.scheduled_dep_ts").cast("date")
        observed_df = merged_df.observe(
            observation,
            _count_deltas(),
            F.max("latest_load").cast("string").alias("watermark"),
            collect_partition_values("old_dates", old_date, isnotnull("previous")),
            collect_partition_values("new_dates", flight_date(), merge.is_active()),
        )
        audit_cols = {
            "silver_loaded_at": timestamp_ntz_literal(self._clock()),
            "merge_no": lit(merge_no),
        }
        changes_df = draft.append_side(
            "changes", observed_df.withColumns(audit_cols), "merge_no"
        )
        metrics = observation.get
        on_time_minutes = self.limits.on_time_delay_threshold_minutes
        active_df, deleted_df = changes_df.filter(merge.is_active()), changes_df.filter(
            "deleted and total_reports > 0"
        )
        active_df, deleted_df = self._as_rows(active_df), self._as_rows(deleted_df)
        matched_df = changes_df.filter("total_reports > reports")
        replaced_df = matched_df.filter(isnotnull("previous")).withColumn(
            "flight_date", old_date
        )
        dates = get_observed_partition_values(
            metrics["old_dates"] + metrics["new_dates"]
        )
        if "merges" in before:
            deleted_df = upsert_rows(
                self.table.read_side("deleted"), deleted_df, ["flight_id"], matched_df
            )
        run_in_parallel(
            self._spark,
            lambda: self._write_flights(draft, active_df, replaced_df, dates, before),
            lambda: draft.replace_side("deleted", deleted_df.hint("rebalance")),
        )
        loaded_at = (
            str(self._clock())
            if metrics["growth"].reports > 0
            else before.get("loaded_at")
        )
        state = {
            **_advance_state(before, metrics),
            "merges": merge_no,
            "keyless": False,
            "on_time_minutes": on_time_minutes,
            "built_at": before.get("built_at", str(utc_now())),
            "loaded_at": loaded_at,
        }
        return SilverCandidate(draft, state)

    def _write_flights(
        self,
        draft: Draft,
        new_df: DataFrame,
        replaced_df: DataFrame,
        dates: set[Any],
        before: State,
    ) -> None:
        """Rewrite the partitions for ``dates``, or all of them if the on-time threshold changed."""
        key_cols = ["flight_id"]
        on_time_minutes = self.limits.on_time_delay_threshold_minutes
        if "merges" not in before:
            draft.replace(rebalance_by_partition(new_df, "flight_date"))
            return
        stored_df = scale_shuffle_partitions(
            self.table.read(), before["totals"]["silver_rows"]
        )
        if before["on_time_minutes"] != on_time_minutes:
            stored_df = with_delay_classes(stored_df, on_time_minutes)
            draft.replace(
                rebalance_by_partition(
                    upsert_rows(stored_df, new_df, key_cols, replaced_df), "flight_date"
                )
            )
            return
        for group in group_partitions(replaced_df, "flight_date", key_cols, dates):
            unchanged_df = join_null_safe(
                group.of(stored_df), group.keys(replaced_df, key_cols), key_cols, "anti"
            )
            draft.replace(
                self.table.laid_out(unchanged_df, group.of(new_df), group), group.values
            )

    def _as_rows(self, records_df: DataFrame) -> DataFrame:
        flights_df = records_df.select(
            *SILVER_COLUMNS, col("total_reports").alias("reports")
        )
        return with_delay_classes(
            flights_df, self.limits.on_time_delay_threshold_minutes
        )


@dataclass(frozen=True)
class IncrementalGold:
    """A Gold table with one row per ``grain``, maintained from an ``IncrementalSilver``.

    Rows are stored with their counters. An incremental refresh subtracts each changed flight's old
    contribution and adds its new one, so it reads only Silver's change sets, never Silver itself.
    All rows that share an affected ``key`` are recomputed, and ``silver_merge`` records the merge
    number at that point.
    """

    table: ParquetTable
    silver: IncrementalSilver
    grain: Sequence[str]
    key: Sequence[str]
    partition: Column
    with_measures: Callable[[DataFrame], DataFrame]
    tallies: Callable[[], dict[str, Column]]

    @classmethod
    def daily(cls, path: str, silver: IncrementalSilver) -> Self:
        """Create the daily table, partitioned by route bucket and refreshed by route.

        A change to one day affects the z-scores of all other days on that route.
        """
        table = ParquetTable(silver.table.spark, path, "route_bucket")
        bucket = pmod(F.hash(*ROUTE_KEY), ROUTE_BUCKETS)
        with_measures = partial(gold.with_daily_measures, limits=silver.limits)
        return cls(
            table,
            silver,
            ROUTE_DAY_KEY,
            ROUTE_KEY,
            bucket,
            with_measures,
            checks.GOLD.tallies,
        )

    @classmethod
    def hourly(cls, path: str, silver: IncrementalSilver) -> Self:
        """Create the hourly table, partitioned by date and refreshed by route-day."""
        table = ParquetTable(silver.table.spark, path, "flight_date")
        layout = ROUTE_HOUR_KEY, ROUTE_DAY_KEY, col("flight_date")
        return cls(
            table, silver, *layout, gold.with_hourly_measures, checks.hourly_tallies
        )

    def rows(self) -> DataFrame:
        """Read the Gold table."""
        return self.table.read()

    def totals(self) -> dict[str, int]:
        """Return the table-wide total of each counter in ``tallies``, without a scan."""
        return self.table.state().get("totals", {})

    def refresh(self) -> None:
        """Apply pending Silver changes, or rebuild if Silver was replaced or a threshold changed."""
        draft = self.table.draft()
        silver_state = self.silver.table.state()
        if "merges" not in silver_state:
            return
        spark = self.table.spark
        limits = self.silver.limits
        merges = silver_state["merges"]
        fingerprint = [
            silver_state["built_at"],
            limits.on_time_delay_threshold_minutes,
            limits.z_score_threshold,
            ROUTE_BUCKETS,
        ]
        before = draft.state if draft.state.get("basis") == fingerprint else {}
        totals = dict(before.get("totals", {}))

        def write_partitions(df: DataFrame, partitions: set[Any] | None = None) -> None:
            observation = Observation()
            draft.replace(self._measured(df, observation), partitions)
            totals.update(_apply_deltas(totals, observation.get))

        if not before:
            with small_splits(spark):
                flights_df = scale_shuffle_partitions(
                    self.silver.flights(), silver_state["totals"]["silver_rows"]
                )
                counters_df = self._summed(gold.with_counters(flights_df, limits))
                write_partitions(
                    rebalance_by_partition(
                        self._derived(counters_df, merges), self.table.partition
                    )
                )
        elif pending_merges := range(before["merges"] + 1, merges + 1):
            with small_splits(spark), workspace(spark, "refresh") as materialize:
                changes_df = scale_shuffle_partitions(
                    self.silver.changes(pending_merges)
                )
                deltas_df = materialize(
                    self._summed(merge.counter_changes(changes_df, limits))
                )
                stored_df = scale_shuffle_partitions(
                    self.rows(), silver_state["totals"]["silver_rows"]
                )
                for group in group_partitions(
                    deltas_df, self.table.partition, self.key
                ):
                    write_partitions(
                        self._changed(stored_df, deltas_df, group, merges), group.values
                    )
        else:
            return
        draft.publish(basis=fingerprint, merges=merges, totals=totals)

    def _summed(self, counters_df: DataFrame) -> DataFrame:
        return gold.roll_up(counters_df, *self.grain).withColumn(
            self.table.partition, self.partition
        )

    def _derived(self, counters_df: DataFrame, merges: int) -> DataFrame:
        audit_cols = {
            "silver_merge": lit(merges),
            "gold_loaded_at": timestamp_ntz_literal(utc_now()),
        }
        return self.with_measures(counters_df).withColumns(audit_cols)

    def _changed(
        self,
        stored_df: DataFrame,
        deltas_df: DataFrame,
        group: PartitionGroup,
        merges: int,
    ) -> DataFrame:
        """Apply counter deltas to a partition group.

        The result includes rows left with no flights, and the previous ``tallies`` as ``was_*``.
        """
        previous_cols = {f"was_{name}": expr for name, expr in self.tallies().items()}
        stored_df = group.of(stored_df).withColumns(previous_cols)
        keys = group.keys(deltas_df, self.key)
        affected_df = join_null_safe(stored_df, keys, self.key, "semi")
        combined_df = affected_df.unionByName(
            group.of(deltas_df), allowMissingColumns=True
        )
        # Repartition by key so the aggregation and the per-key measures share one shuffle.
        partitioned_df = combined_df.repartition(*self.key)
        aggregated_df = partitioned_df.groupBy(*self.grain).agg(
            *sum_columns(*gold.COUNTERS, *previous_cols)
        )
        updated_df = self._derived(
            aggregated_df.withColumn(self.table.partition, self.partition), merges
        )
        return self.table.laid_out(
            join_null_safe(stored_df, keys, self.key, "anti"), updated_df, group
        )

    def _measured(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Drop rows with no flights; ``observation`` captures the deltas to the totals on write."""
        delta_exprs = []
        for name, expr in self.tallies().items():
            previous_total = total(f"was_{name}") if f"was_{name}" in df.columns else 0
            delta_exprs.append(
                (total(when(gold.has_flights(), expr)) - previous_total).alias(name)
            )
        previous_cols = (f"was_{name}" for name in self.tallies())
        return (
            df.observe(observation, *delta_exprs)
            .filter(gold.has_flights())
            .drop(*previous_cols)
        )


def _to_storage_schema(df: DataFrame, deleted: bool) -> DataFrame:
    return df.withColumnRenamed("reports", "total_reports").withColumn(
        "deleted", lit(deleted)
    )


def _count_deltas() -> Column:
    delta_exprs = [
        total(delta).alias(name) for name, delta in merge.counter_deltas().items()
    ]
    return struct(*delta_exprs).alias("growth")


def _filter_after_watermark(df: DataFrame, arrival_col: str, state: State) -> DataFrame:
    loaded_until = watermark(state)
    return (
        df.filter(col(arrival_col) > timestamp_ntz_literal(loaded_until))
        if loaded_until
        else df
    )


def _advance_state(before: State, metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Return the totals and watermark updated with the observed ``growth`` and ``watermark``."""
    watermarks = filter(None, [metrics["watermark"], before.get("watermark")])
    return {
        "totals": _apply_deltas(before.get("totals", {}), metrics["growth"].asDict()),
        "watermark": max(watermarks, key=datetime.fromisoformat, default=None),
    }


def _apply_deltas(
    totals: Mapping[str, int], deltas: Mapping[str, int]
) -> dict[str, int]:
    return {
        name: totals.get(name, 0) + deltas.get(name, 0) for name in {**totals, **deltas}
    }
