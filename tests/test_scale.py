"""Cluster scalability: scan pruning, data skew, bounded broadcasts and idempotent retries."""

import re
import time
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import asc, col, count, desc, expr, spark_partition_id, when

from tarmac.operators import audits, gold, ordering, selections, silver
from tarmac.plans.medallion import Medallion
from tarmac.queries import airports, dashboard, increments, models, quality, report
from tarmac.schemas import REPORT_COLUMNS
from tarmac.session import (
    SHUFFLE_PARTITIONS,
    run_in_parallel,
    session_setting,
    scale_shuffle_partitions,
)
from tarmac.sources.datasets import read_bronze, read_flights
from tarmac.sources.stores import FolderStore
from tests.support import values


@pytest.fixture
def plan_of(spark, capsys):
    """Disable auto broadcast joins and yield a function returning a DataFrame's physical plan."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        dashboard.anomaly_search,
        dashboard.route_focus,
        increments.anomaly_flag_changes,
        quality.quality_gate_by_config,
        report.bi_kpi_cards,
        report.bi_on_time_trend,
        report.bi_passengers_by_hour,
        report.calendar_model,
    ],
)
def test_every_join_is_an_equi_join(spark, odd_data, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, odd_data)))


def test_gold_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, odd_data, plan_of
):
    plan = plan_of(gold.daily_route_performance(read_flights(spark, odd_data)))
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan.rpartition("Exchange")[2]
    assert not re.search("flight_id|source_file|actual_dep_ts", plan)


def test_deduplication_shuffles_once_after_partial_max(spark, odd_data, plan_of):
    plan = plan_of(
        silver.deduplicate_flights(silver.clean_and_cast(read_bronze(spark, odd_data)))
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_watermark_filter_is_pushed_down(spark, odd_data, plan_of):
    plan = plan_of(increments.silver_merge_changes(spark, odd_data))
    assert "GreaterThan(bronze_loaded_at,2025-04-01T00:00)" in plan


@pytest.mark.parametrize(
    "query", [increments.silver_merge_changes, report.calendar_model]
)
def test_flight_history_is_scanned_once(spark, odd_data, plan_of, query):
    assert plan_of(query(spark, odd_data)).count("flight_history.parquet") == 1


def test_silver_as_of_pushes_down_filter_and_shuffles_once(spark, odd_data, plan_of):
    plan = plan_of(increments.silver_as_of(spark, odd_data))
    assert "LessThanOrEqual(delivered_at,2025-07-01T00:00)" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [models.delay_risk_model, models.delay_minutes_model])
def test_delay_model_scoring_uses_single_join_on_route(spark, odd_data, plan_of, query):
    [join_keys] = re.findall(r"Join \[(.*?)\]", plan_of(query(spark, odd_data)))
    assert re.fullmatch(r"origin#\d+, dest#\d+", join_keys)


def test_on_time_thresholds_are_not_collected_to_driver(spark, odd_data):
    spark.sparkContext.setJobGroup("planning", "")
    try:
        airports.on_time_by_config(spark, odd_data)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []


def test_reports_with_skewed_flight_id_are_spread_across_partitions(spark, plan_of):
    skewed_id = when(col("id") % 3 == 0, "resent").otherwise(expr("string(id div 2)"))
    columns = {
        name: col("id").cast("string") for name in (*REPORT_COLUMNS, "source_file")
    }
    bronze_df = (
        spark.range(0, 60_000, 1, 12)
        .withColumns(columns | {"flight_id": skewed_id})
        .drop("id")
    )
    aqe_prefix = "spark.sql.adaptive"
    with (
        session_setting(spark, f"{aqe_prefix}.advisoryPartitionSizeInBytes", "100k"),
        session_setting(spark, f"{aqe_prefix}.coalescePartitions.enabled", "false"),
        session_setting(spark, f"{aqe_prefix}.skewJoin.skewedPartitionFactor", 2),
        session_setting(
            spark, f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
    ):
        duplicates_df = audits.prefilter_reports(
            silver.clean_and_cast(bronze_df), count("*") > 1
        )
        rows = values(
            duplicates_df.withColumn("task", spark_partition_id()),
            "task",
            *duplicates_df.columns,
        )
    rows_per_task = Counter(
        task for task, flight_id, *_ in rows if flight_id == "resent"
    )
    assert rows_per_task.total() == 20_000
    assert max(rows_per_task.values()) <= 7_000


def test_all_routes_selection_joins_each_fact_once_without_skew(spark, plan_of):
    facts_df = spark.range(4000).withColumn("route", expr("string(id % 100)"))
    filters_df = spark.sql("VALUES (1, NULL), (2, '7'), (3, 'unknown')").toDF(
        "filter_id", "scope"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = selections.join_by_scope(facts_df, "route", filters_df)
        rows = values(
            joined_df.withColumn("task", spark_partition_id()),
            "filter_id",
            "id",
            "task",
        )
    expected = [*((1, n) for n in range(4000)), *((2, n) for n in range(7, 4000, 100))]
    assert sorted(row[:2] for row in rows) == expected
    assert max(Counter(task for *_, task in rows).values()) < 2000


@pytest.mark.parametrize("flights, partitions", [(0, 8), (10**8, 25)])
def test_shuffle_partitions_scale_with_load_without_changing_session_config(
    spark, plan_of, flights, partitions
):
    counts_df = (
        scale_shuffle_partitions(spark.range(9), flights).groupBy(col("id") % 2).count()
    )
    assert f", {partitions}), ENSURE_REQUIREMENTS" in plan_of(counts_df)
    assert values(counts_df, "count") == [4, 5]
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_load_in_isolated_session_reports_same_metrics(spark, odd_data, tmp_path):
    pipeline = Medallion(FolderStore(spark, str(tmp_path)))
    bronze_df = read_bronze(spark, odd_data)
    assert (
        pipeline.load_silver(bronze_df, 10**8).measured
        == pipeline.load_silver(bronze_df).measured
    )


def test_concurrent_jobs_leave_session_config_unchanged(spark):
    def run_job(partitions, start_delay, duration):
        time.sleep(start_delay)
        with session_setting(spark, SHUFFLE_PARTITIONS, partitions):
            time.sleep(duration)

    run_in_parallel(spark, lambda: run_job(2, 0, 0.2), lambda: run_job(3, 0.1, 0.3))
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_ranks_are_consecutive_across_partitions(spark, plan_of):
    scores_df = spark.range(1000).withColumn("score", col("id") % 3)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked_df = ordering.with_rank(scores_df, [desc("score"), asc("id")], "rank")
    expected = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    assert values(ranked_df, "rank", "id") == list(enumerate(expected, start=1))
    assert len(ranked_df.inputFiles()) > 1
    assert "SinglePartition" not in plan_of(ranked_df)


def test_running_totals_accumulate_across_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        totals_df = ordering.with_running_total(
            spark.range(100), [asc("id")], col("id")
        )
    assert values(totals_df, *totals_df.columns) == [
        (n, n * (n + 1) // 2, 4950) for n in range(100)
    ]


def test_task_retry_does_not_double_count_rows(spark, odd_data, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone")

    pipeline = Medallion(FolderStore(spark, str(tmp_path)))
    source_df = read_bronze(spark, odd_data)
    baseline = pipeline.load_bronze(source_df)
    retried = pipeline.load_bronze(
        source_df.mapInArrow(fail_first_attempt, source_df.schema)
    )
    assert retried.measured == baseline.measured
    assert pipeline.store.read(pipeline.tables.bronze).count() == source_df.count()
