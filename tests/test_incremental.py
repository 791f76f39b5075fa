"""Tests that incremental loads match a full load, regardless of batch boundaries or crashes."""

import random
from datetime import date, timedelta

import pytest

from tarmac.config import Limits
from tarmac.operators import checks, gold, silver
from tarmac.operators.checks import QualityGateError
from tarmac.plans.incremental import IncrementalLakehouse
from tarmac.plans.incremental_tables import watermark
from tarmac.schemas import FEED_SCHEMA
from tests.odd_rows import generate_edge_case_reports
from tests.support import (
    NOON,
    SimulatedCrash,
    assert_same_rows,
    make_bronze_df,
    make_flight,
    make_df,
    partition_files,
    report,
    make_silver_df,
    crash_before_commit,
    values,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return IncrementalLakehouse(spark, str(tmp_path))


def feed(spark, *reports):
    return make_df(spark, reports, FEED_SCHEMA)


def test_batched_merges_match_full_load(spark, lakehouse):
    reports = generate_edge_case_reports(
        random.Random(1), 1500, 400, bronze_loaded_at=[NOON]
    )
    for batch_index in range(4):
        lakehouse.silver.merge(make_bronze_df(spark, reports[batch_index::4]))
        if batch_index != 1:
            lakehouse.refresh_gold()

    typed_df = silver.clean_and_cast(make_bronze_df(spark, reports))
    flights_df = silver.silver_rows(silver.deduplicate_flights(typed_df))
    daily_df = gold.daily_route_performance(flights_df)
    hourly_df = gold.hourly_volume(flights_df)
    assert_same_rows(lakehouse.silver.flights(), flights_df)
    assert_same_rows(lakehouse.daily.rows(), daily_df)
    assert_same_rows(lakehouse.hourly.rows(), hourly_df)
    daily_rows = daily_df.collect()
    assert lakehouse.daily.totals() | lakehouse.hourly.totals() == {
        "daily_rows": len(daily_rows),
        "null_averages": sum(row.avg_delay_min is None for row in daily_rows),
        "anomalies": sum(row.delay_anomaly_flag for row in daily_rows),
        "hourly_rows": hourly_df.count(),
    }
    expected_checks_df = checks.silver_checks(make_bronze_df(spark, reports))
    assert lakehouse.silver_result().checks == expected_checks_df.collect()


def test_repeated_incremental_loads_rewrite_only_affected_partitions(spark, lakehouse):
    def make_report(day, flight_id, delay):
        return report(
            flight_id,
            scheduled_dep=str(NOON + timedelta(days=day)),
            delay_min=str(delay),
        )

    tables = lakehouse.silver.table, lakehouse.hourly.table
    for day in range(30):
        files_before = list(map(partition_files, tables))
        reports = [
            make_report(day, f"F{day}", 0),
            make_report(day // 2, f"F{day // 2}", day),
        ]
        lakehouse.silver.merge(make_bronze_df(spark, reports))
        lakehouse.hourly.refresh()
        affected_partitions = {
            f"flight_date={row['scheduled_dep'][:10]}" for row in reports
        }
        for old, new in zip(files_before, map(partition_files, tables)):
            assert {
                name for name in new if new[name] != old.get(name)
            } == affected_partitions
    assert [spark.read.parquet(table.path).count() for table in tables] == [30, 30]


def test_merge_updates_flights_with_edge_case_dates(spark, lakehouse):
    dates = ["0000-01-01", "1582-10-10", "9999-12-31"]
    for delay in "12":
        reports = [
            report(day, scheduled_dep=f"{day} 12:00:00", delay_min=delay)
            for day in dates
        ]
        lakehouse.silver.merge(make_bronze_df(spark, reports))
        lakehouse.hourly.refresh()
    assert values(lakehouse.silver.flights(), "delay_min") == [2, 2, 2]
    assert sum(values(lakehouse.hourly.rows(), "delay_minutes")) == 6


def test_tables_are_readable_via_catalog_or_single_file_scan(spark, lakehouse, capsys):
    spark.sql("CREATE DATABASE increments")
    rescheduled = report(
        scheduled_dep="2025-01-02 12:00:00", delay_min="9", delivered_at=LATER
    )
    for reports in [report(), report("F2", scheduled_dep="")], [rescheduled]:
        lakehouse.run(feed(spark, *reports))
        lakehouse.register("increments")
    for name in "silver_flights", "gold_daily_route_performance", "gold_hourly_volume":
        assert values(spark.table(f"increments.{name}"), "flight_date") == [
            None,
            date(2025, 1, 2),
        ]
    for df in (
        lakehouse.silver.flights(),
        lakehouse.daily.rows(),
        lakehouse.hourly.rows(),
    ):
        df.explain()
        plan = capsys.readouterr().out
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_crash_before_each_commit_causes_no_data_loss_or_duplicates(spark, lakehouse):
    batch_1 = [report("F1"), report("F2", dest="CCC")]
    batch_2 = [
        report("F2", delay_min="9", delivered_at=LATER),
        report("F3", delivered_at=LATER),
    ]
    assert lakehouse.run(feed(spark, *batch_1)) == (2, 2, 2, 2, 0)

    source_df = feed(spark, *batch_1, *batch_2)
    tables = [
        lakehouse.bronze.table,
        lakehouse.silver.table,
        lakehouse.daily.table,
        lakehouse.log,
    ]
    for table in tables:
        with crash_before_commit(table), pytest.raises(SimulatedCrash):
            lakehouse.run(source_df)
    assert lakehouse.run(source_df) == (2, 3, 1, 1, 0)
    assert lakehouse.run(source_df) == (0, 3, 1, 1, 0)

    assert values(lakehouse.bronze.table.read(), "flight_id") == [
        "F1",
        "F2",
        "F2",
        "F3",
    ]
    assert values(lakehouse.daily.rows(), "dest", "avg_delay_min") == [("BBB", 6.33)]
    log_counts_df = lakehouse.log.read().groupBy("stage").count()
    assert values(log_counts_df, "stage", "count") == [
        ("bronze", 2 * 5),
        ("gold", 3 * 5),
        ("silver", 2 * 9),
    ]


def test_stale_feed_logs_one_freshness_failure_across_retries(spark, tmp_path):
    stale_time = NOON + timedelta(minutes=61)
    for now in NOON, stale_time, stale_time:
        lakehouse = IncrementalLakehouse(spark, str(tmp_path), clock=lambda: now)
        lakehouse.run(feed(spark, report()), scheduled_at=now)
    failed_df = lakehouse.log.read().filter("not passed")
    assert values(failed_df, "check_name", "check_value") == [(checks.FRESHNESS, 61)]


def test_withdrawing_delivery_falls_back_to_best_remaining_reports(spark, lakehouse):
    bad_fields = {"source_file": "bad.csv", "delay_min": "50"}
    reports = [
        report("falls back"),
        report("falls back", dest="CCC", **bad_fields),
        report("vanishes", **bad_fields),
    ]
    reports += [
        report("returns"),
        report("returns", origin="", **bad_fields),
        report("untouched"),
    ]
    lakehouse.run(feed(spark, *reports))
    for _ in range(2):
        lakehouse.withdraw(feed(spark, report(**bad_fields)))
    actual = values(lakehouse.silver.flights(), "flight_id", "reports")
    assert actual == [("falls back", 1), ("returns", 1), ("untouched", 1)]
    for table in lakehouse.daily, lakehouse.hourly:
        assert values(table.rows(), "dest", "scheduled_flights") == [("BBB", 3)]
    assert lakehouse.silver_result().measured[checks.DUPLICATES] == 0

    resent = [
        report("resent", delivered_at=LATER, **bad_fields),
        report("vanishes", delivered_at=LATER),
    ]
    assert lakehouse.run(feed(spark, *resent)) == (2, 4, 1, 1, 0)
    assert lakehouse.bronze.table.read().count() == 8


def test_only_rows_after_watermark_are_merged_exactly_once(spark, lakehouse):
    layer = lakehouse.silver
    layer.merge_new(make_bronze_df(spark, [report("F1")]))
    bronze_df = make_bronze_df(
        spark, [report("at watermark"), report("F2", bronze_loaded_at=LATER)]
    )
    layer.merge_new(bronze_df)
    layer.merge_new(bronze_df)

    assert values(layer.flights(), "flight_id", "reports") == [("F1", 1), ("F2", 1)]
    assert (layer.table.state()["merges"], watermark(layer.table.state())) == (2, LATER)


def test_stale_snapshot_read_fails_instead_of_mixing_versions(spark, lakehouse):
    lakehouse.silver.merge(make_bronze_df(spark, [report("F1")]))
    snapshot_df = lakehouse.silver.flights()
    lakehouse.silver.merge(make_bronze_df(spark, [report("F2", scheduled_dep="")]))
    assert values(snapshot_df, "flight_id") == ["F1"]
    lakehouse.silver.merge(make_bronze_df(spark, [report("F3")]))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        snapshot_df.collect()


def test_refresh_recomputes_only_affected_routes(spark, lakehouse):
    next_day = {"scheduled_dep": "2025-01-02 12:00:00"}
    initial_reports = [report("F1"), report("F2", **next_day), report("F3", dest="CCC")]
    for reports in (
        initial_reports,
        [report("F1", delay_min="9"), report("F3", dest="CCC")],
    ):
        lakehouse.silver.merge(make_bronze_df(spark, reports))
        lakehouse.refresh_gold()

    for layer, expected_count in ((lakehouse.daily, 2), (lakehouse.hourly, 1)):
        assert (
            values(layer.rows().filter("silver_merge = 2"), "dest")
            == ["BBB"] * expected_count
        )
        files_before = partition_files(layer.table)
        layer.refresh()
        assert partition_files(layer.table) == files_before


def test_gold_is_rebuilt_when_on_time_threshold_changes(spark, lakehouse, tmp_path):
    lakehouse.silver.merge(make_bronze_df(spark, [report(delay_min="20")]))
    thresholds = Limits(on_time_delay_threshold_minutes=30)
    tables = [
        lakehouse.daily,
        IncrementalLakehouse(spark, str(tmp_path), limits=thresholds).daily,
    ]
    for expected_on_time, daily_table in enumerate(tables):
        daily_table.refresh()
        assert daily_table.rows().first().on_time_flights == expected_on_time


def test_run_without_new_rows_still_deletes_adopted_flights_with_missing_keys(
    spark, tmp_path
):
    path = f"{tmp_path}/stored"
    make_silver_df(
        spark, [make_flight("F1"), make_flight("F2", origin="")]
    ).write.parquet(path)
    lakehouse = IncrementalLakehouse(spark, str(tmp_path))
    lakehouse.adopt(spark.read.parquet(path), loaded_until=NOON)
    assert lakehouse.run(feed(spark, report("already loaded"))) == (0, 1, 1, 1, 0)
    assert spark.read.parquet(path).count() == 2


def test_source_with_missing_column_is_logged_and_not_loaded(spark, lakehouse):
    with pytest.raises(QualityGateError):
        lakehouse.run(feed(spark, report()).drop("origin"))
    assert values(lakehouse.log.read(), "details") == ["The source lacks: origin"]
    assert not lakehouse.bronze.table.exists()


def test_rebuild_is_published_only_after_passing_quality_gate(spark, tmp_path):
    strict_lakehouse = IncrementalLakehouse(spark, str(tmp_path))
    strict_lakehouse.silver.merge(make_bronze_df(spark, [report("old")]))
    strict_lakehouse.daily.refresh()
    staged = strict_lakehouse.silver.rebuild(
        make_bronze_df(spark, [report("new", dest="CCC")] * 2)
    )
    with pytest.raises(QualityGateError):
        strict_lakehouse.publish_after_gate(staged)
    assert values(strict_lakehouse.silver.flights(), "flight_id") == ["old"]

    thresholds = Limits(min_silver_to_bronze_row_ratio=0.5)
    IncrementalLakehouse(spark, str(tmp_path), limits=thresholds).publish_after_gate(
        staged
    )
    assert values(strict_lakehouse.silver.flights(), "flight_id") == ["new"]
    strict_lakehouse.daily.refresh()
    assert values(strict_lakehouse.daily.rows(), "dest") == ["CCC"]
    assert strict_lakehouse.log.read().count() == 2 * 9
