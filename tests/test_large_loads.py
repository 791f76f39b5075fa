"""Tests that large loads bound task size and shuffle changed rows rather than existing data."""

import gzip
import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tarmac import session
from tarmac.operators import gold, silver
from tarmac.plans import incremental_tables
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.plans.medallion import Medallion
from tarmac.queries.loads import feed_as_csv
from tarmac.session import session_setting
from tarmac.sources import tables
from tarmac.sources.stores import FolderStore
from tarmac.streaming.layers import ProvisionalAnomalyStream
from tarmac.streaming.replay import replay
from tests.odd_rows import generate_edge_case_reports
from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_df,
    make_flight,
    partition_files,
    report,
    make_silver_df,
    values,
    write_dataset,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_PARTITION_BYTES = str(16 * 2**20)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return IncrementalLakehouse(spark, str(tmp_path))


@pytest.fixture
def writes(spark, monkeypatch):
    """Record each Parquet write's physical plan and split size, with auto-broadcast disabled."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append((plan, spark.conf.get(MAX_PARTITION_BYTES_KEY)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield recorded_writes
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_three_day_bronze_df(spark, flight_numbers, **overrides):
    reports = [
        report(
            f"F{number}",
            scheduled_dep=str(NOON + timedelta(days=number % 3)),
            **overrides,
        )
        for number in flight_numbers
    ]
    return make_bronze_df(spark, reports)


def test_merge_shuffle_joins_only_keys_of_existing_flights(spark, lakehouse, writes):
    lakehouse.silver.merge(make_three_day_bronze_df(spark, range(30)))
    lakehouse.silver.merge(
        make_three_day_bronze_df(spark, range(27, 33), delay_min="9")
    )
    assert values(lakehouse.silver.flights(), "delay_min") == [5] * 27 + [9] * 6
    full_row_scan = re.compile(
        r"FileScan.*pax_count.*PartitionFilters: \[[^\]]*flight_date"
    )
    plans = [plan for plan, _ in writes if full_row_scan.search(plan)]
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
    assert {split_size for _, split_size in writes} == {SMALL_PARTITION_BYTES}


def test_large_batch_merge_uses_more_shuffle_partitions(
    spark, lakehouse, writes, monkeypatch
):
    monkeypatch.setattr(incremental_tables, "REPORTS_PER_SORT", 2)
    for _ in range(2):
        lakehouse.silver.merge(make_three_day_bronze_df(spark, range(30)))
    assert (
        sum(
            ", 15), ENSURE_REQUIREMENTS" in plan for plan, _ in writes if "max(" in plan
        )
        == 2
    )
    assert values(lakehouse.silver.flights(), "reports") == [2] * 30


def test_partition_groups_cover_each_partition_once_and_respect_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(tables, "BROADCAST_PASSES", 2)
    days = [1, 2, 3, 3, 3, 4, 4, None]
    changes_df = spark.createDataFrame(
        list(zip(days, "abcdefgh")), "day int, id string"
    )
    groups = tables.group_partitions(changes_df, "day", ["id"], also={"0"})
    assert [(group.values, group.is_broadcast) for group in groups] == [
        ({"0", "1", "2"}, True),
        ({"4"}, True),
        ({"3", None}, False),
    ]


def test_merging_changes_above_broadcast_limit_matches_full_load(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(tables, "TINY_PARTITION_BYTES", 0)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(tables, "BROADCAST_PASSES", 2)
    reports = generate_edge_case_reports(
        random.Random(2), 600, 200, bronze_loaded_at=[NOON]
    )
    for batch_index in range(2):
        lakehouse.silver.merge(make_bronze_df(spark, reports[batch_index::2]))
        lakehouse.refresh_gold()
    typed_df = silver.clean_and_cast(make_bronze_df(spark, reports))
    flights_df = silver.silver_rows(silver.deduplicate_flights(typed_df))
    daily_df = gold.daily_route_performance(flights_df)
    hourly_df = gold.hourly_volume(flights_df)
    assert_same_rows(lakehouse.silver.flights(), flights_df)
    assert_same_rows(lakehouse.daily.rows(), daily_df)
    assert_same_rows(lakehouse.hourly.rows(), hourly_df)
    assert lakehouse.daily.totals()["daily_rows"] == daily_df.count()
    assert lakehouse.hourly.totals()["hourly_rows"] == hourly_df.count()


def test_small_splits_apply_until_last_context_exits_and_never_increase_split_size(
    spark,
):
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    first_context = session.small_splits(spark)
    second_context = session.small_splits(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == SMALL_PARTITION_BYTES
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "1MB"), session.small_splits(
        spark
    ):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1MB"


def test_daily_refresh_avoids_shuffle_join_and_aggregates_by_route(
    spark, lakehouse, writes
):
    for delay in "59":
        lakehouse.silver.merge(
            make_three_day_bronze_df(spark, range(6), delay_min=delay)
        )
        writes.clear()
        lakehouse.daily.refresh()
    assert values(lakehouse.daily.rows(), "avg_delay_min") == [9, 9, 9]
    plan, split_size = writes[-1]
    assert not re.search(r"SortMergeJoin|hashpartitioning\(flight_date", plan)
    assert split_size == SMALL_PARTITION_BYTES


def test_initial_gold_backfill_uses_small_splits(spark, lakehouse, writes):
    lakehouse.silver.merge(make_three_day_bronze_df(spark, range(6)))
    writes.clear()
    lakehouse.daily.refresh()
    assert [split_size for _, split_size in writes] == [SMALL_PARTITION_BYTES]


def test_large_backfill_file_is_split_across_tasks(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setitem(tables.SMALL_ROW_GROUPS, "parquet.block.size", 16_000)
    monkeypatch.setattr(session, "SPLIT_BYTES", 16_000)
    job = ProvisionalAnomalyStream(spark, str(tmp_path))
    rows_per_task = []

    def count_by_task(batch_df, _):
        tasks_df = batch_df.selectExpr("spark_partition_id() AS task")
        rows_per_task.extend(values(tasks_df.groupBy("task").count(), "count"))

    monkeypatch.setattr(job, "process_batch", count_by_task)
    monkeypatch.setattr(job, "result", lambda: None)
    feed_df = make_three_day_bronze_df(spark, range(9000)).withColumnRenamed(
        "bronze_loaded_at", "delivered_at"
    )
    replay(job, feed_df.coalesce(1), "delivered_at", [NOON])
    assert sum(rows_per_task) == 9000
    assert max(rows_per_task) < 4500
    assert writes[0][1] == "16000"


def test_full_silver_load_bounds_map_and_reduce_side_sorts(spark, tmp_path, writes):
    pipeline = Medallion(FolderStore(spark, str(tmp_path)))
    pipeline.load_silver(make_three_day_bronze_df(spark, range(6)), reports=40_000_000)
    [(plan, split_size)] = writes
    assert ", 40), ENSURE_REQUIREMENTS" in plan
    assert split_size == SMALL_PARTITION_BYTES


def test_full_gold_load_bounds_map_and_reduce_side_aggregations(
    spark, tmp_path, writes, monkeypatch
):
    flights_df = make_silver_df(spark, [make_flight("F1"), make_flight("F2", day=1)])
    monkeypatch.setattr(flights_df, "count", lambda: 10**8)
    pipeline = Medallion(FolderStore(spark, str(tmp_path)))
    pipeline.load_gold(flights_df)
    actual = [
        (", 25), ENSURE_REQUIREMENTS" in plan, split_size)
        for plan, split_size in writes
    ]
    assert actual == [(True, SMALL_PARTITION_BYTES)] * 2
    assert values(pipeline.store.read(pipeline.tables.hourly), "scheduled_flights") == [
        1,
        1,
    ]


def test_unchanged_rows_are_shuffled_only_when_file_count_triggers_compaction(
    spark, lakehouse, writes, monkeypatch
):
    monkeypatch.setattr(tables, "TINY_PARTITION_BYTES", 0)
    monkeypatch.setattr(tables, "SPARE_FILES", 2)
    shuffle_counts, file_counts = [], []
    for i in range(3):
        writes.clear()
        reports = [report(f"F{i}", dest=f"D{i}"), report("resent", delay_min=str(i))]
        lakehouse.silver.merge(make_bronze_df(spark, reports))
        lakehouse.hourly.refresh()
        rebalance_inputs = (
            plan.partition("REBALANCE_PARTITIONS_BY_COL")[2] for plan, _ in writes
        )
        shuffle_counts.append(
            sum("LeftAnti" in subplan for subplan in rebalance_inputs)
        )
        for table in lakehouse.silver.table, lakehouse.hourly.table:
            file_counts += map(len, partition_files(table).values())
    assert (shuffle_counts, file_counts) == ([0, 0, 2], [1, 1, 2, 2, 1, 1])
    expected = [("BBB", 2), ("D0", 5), ("D1", 5), ("D2", 5)]
    assert values(lakehouse.silver.flights(), "dest", "delay_min") == expected
    assert values(lakehouse.hourly.rows(), "dest", "delay_minutes") == expected


def test_exported_feed_is_compressed_and_round_trips(spark, tmp_path):
    reports = [report(f"F{i:04d}", status=' "late",\nsay é ') for i in range(2000)]
    with feed_as_csv(
        spark, write_dataset(tmp_path, {"flight_feed": reports})
    ) as config:
        [compressed] = (
            file.read_bytes() for file in Path(config.source_csv_path).glob("part-*")
        )
        actual = values(config.read_source(spark), "flight_id", "status")
    assert len(compressed) < len(gzip.decompress(compressed)) / 5
    assert actual == [(row["flight_id"], row["status"]) for row in reports]
