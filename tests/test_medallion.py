"""Full loads from CSV files: output tables, quality logs and quality gate failures."""

import re
from dataclasses import astuple
from datetime import timedelta

import pytest

from tarmac.config import DEFAULT_TABLES as TABLES
from tarmac.config import TableNames
from tarmac.operators.checks import QualityGateError
from tarmac.operators.summaries import route_summary
from tarmac.plans.medallion import (
    Medallion,
    run_folder_pipeline,
    run_medallion,
    run_stage,
)
from tarmac.schemas import REPORT_COLUMNS
from tarmac.sources.csv import read_deliveries
from tarmac.sources.stores import CatalogStore, FolderStore
from tests.support import (
    CSV_HEADER,
    NOON,
    make_csv_text,
    make_flight,
    report,
    make_silver_df,
    values,
    write_settings,
)

# One of the 21 reports is a duplicate, which is just within the default quality thresholds.
REPORTS = [*(report(f"F{i}") for i in range(20)), report("F0", delay_min="25")]


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "flights.csv"
    path.write_text(make_csv_text(*REPORTS))
    return path


def get_logged_counts(store):
    counts_df = store.read(TABLES.log).groupBy("attempt", "stage").count()
    return values(counts_df, "attempt", "stage", "count")


def test_run_writes_all_layers_to_configured_catalog_tables(spark, source):
    spark.sql("CREATE DATABASE operations")
    store = CatalogStore(spark, "operations")
    settings = write_settings(
        source, TableNames("raw", "clean", "days", "hours", "log")
    )
    run_medallion(store, settings)

    assert store.read("raw").columns == [
        *REPORT_COLUMNS,
        "source_file",
        "bronze_loaded_at",
    ]
    [corrected] = store.read("clean").filter("delay_flag").collect()
    assert corrected.source_file.endswith("/flights.csv")
    [daily], [hourly] = store.read("days").collect(), store.read("hours").collect()
    assert (daily.avg_delay_min, daily.on_time_pct, hourly.passenger_throughput) == (
        6,
        0.95,
        2000,
    )
    assert (
        corrected.bronze_loaded_at < corrected.silver_loaded_at < daily.gold_loaded_at
    )

    log_rows = store.read("log").collect()
    assert len(log_rows) == 19
    assert all(row.passed for row in log_rows)
    assert all(
        re.fullmatch(rf"{row.stage}-\d{{8}}T\d{{6}}Z", row.run_id) for row in log_rows
    )

    source.write_text(make_csv_text(report()))
    run_stage(store, settings, "bronze")
    assert (store.read("raw").count(), store.read("log").count()) == (1, 24)


def test_missing_columns_are_logged_and_bronze_is_not_written(store, source):
    source.write_text(
        source.read_text().replace("status", "STATUS").replace("dest", "to")
    )
    with pytest.raises(QualityGateError, match="required_columns_present"):
        run_medallion(store, write_settings(source))
    assert values(store.read(TABLES.log), "details") == [
        "The source lacks: dest, status"
    ]
    assert not store.exists(TABLES.bronze)


def test_empty_source_fails_bronze_quality_gate(store, source):
    source.write_text(make_csv_text())
    with pytest.raises(QualityGateError, match="bronze_row_count_positive"):
        run_medallion(store, write_settings(source))
    assert get_logged_counts(store) == [(1, "bronze", 5)]
    assert not store.exists(TABLES.silver)


def test_run_resumes_from_failed_stage(store, source):
    with pytest.raises(QualityGateError, match="silver_to_bronze_row_difference_rate"):
        run_medallion(
            store, write_settings(source, min_silver_to_bronze_row_ratio=0.99)
        )
    assert not store.exists(TABLES.daily)

    source.write_text("no longer needed")
    run_medallion(store, write_settings(source), resume=True)
    assert run_medallion(store, write_settings(source), resume=True) == []
    assert get_logged_counts(store) == [
        (1, "bronze", 5),
        (1, "silver", 9),
        (2, "gold", 5),
        (2, "silver", 9),
    ]
    assert values(store.read(TABLES.daily), "scheduled_flights") == [20]


def test_stale_silver_fails_gold_freshness_check_unless_recently_written(spark, store):
    now = NOON + timedelta(hours=3)
    pipeline = Medallion(store, clock=lambda: now)
    flights_df = make_silver_df(spark, [make_flight()])
    with pytest.raises(QualityGateError, match="freshness") as exc_info:
        pipeline.gate(pipeline.load_gold(flights_df))
    assert [check.check_value for check in exc_info.value.failed] == [180]
    pipeline.gate(pipeline.load_gold(flights_df, written_at=now - timedelta(minutes=1)))


def test_folder_pipeline_overwrites_all_tables_before_quality_gate(
    spark, store, source
):
    counts = []
    run_folder_pipeline(spark, str(source), store.root, counts.append)
    source.write_text(make_csv_text(report("F1"), report("F2", origin=" ")))
    with pytest.raises(QualityGateError) as exc_info:
        run_folder_pipeline(spark, str(source), store.root, counts.append)

    assert counts == [(21, 20, 1, 1, 0), (2, 1, 1, 1, 0)]
    assert [check.stage for check in exc_info.value.failed] == ["bronze", "silver"]
    table_dfs = [spark.read.parquet(f"{store.root}/{name}") for name in astuple(TABLES)]
    assert [df.count() for df in table_dfs] == [2, 1, 1, 1, 19]
    assert values(route_summary(table_dfs[2]), "route", "avg_delay_min") == [
        ("AAA → BBB", 5)
    ]


def test_deliveries_use_per_file_headers_and_rejected_files_are_logged(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    reversed_header = ",".join(["note", *reversed(REPORT_COLUMNS)])
    (landing_dir / "usual.csv").write_text(make_csv_text(report("F1")))
    (landing_dir / "reversed.csv").write_text(
        f'\ufeff{reversed_header}\r\n"a,b",7,,,,,X,"Y,",F2\r\n'
    )
    (landing_dir / "short.csv").write_text(CSV_HEADER.removesuffix(",pax_count"))

    Medallion(store).load_deliveries(read_deliveries(spark, str(landing_dir)))
    actual = values(store.read(TABLES.bronze), "flight_id", "origin", "pax_count")
    assert actual == [("F1", "AAA", "100"), ("F2", "Y,", "7")]
    [details] = values(store.read(TABLES.log), "details")
    assert re.search(r"short\.csv .* lacks: pax_count$", details)
