"""End-to-end CLI tests, from CSV files on disk to output tables."""

import os
import re

import pytest

from tarmac import cli
from tarmac.streaming import layers
from tests.support import make_csv_text, report, values, write_settings


@pytest.fixture
def tarmac(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(make_csv_text(report("F1"), report("F2")))
    return input_dir


def write_backdated_file(path, text, seconds):
    path.write_text(text)
    os.utime(
        path, ns=(0, path.with_name("first.csv").stat().st_mtime_ns - seconds * 10**9)
    )


def test_exit_code_reflects_quality_gate_result(tarmac, inbox, tmp_path, capsys):
    command = [
        "run",
        "--config",
        write_settings(inbox),
        "--root",
        tmp_path,
        "--stage",
        "bronze",
    ]
    assert tarmac(*command) == 0
    (inbox / "second.csv").write_text(make_csv_text(report("F3", dest=None)))
    assert tarmac(*command) == 1
    assert "bronze.destination_null_rate" in capsys.readouterr().err


@pytest.mark.parametrize("age", [0, 10**9], ids=["same time", "far older"])
def test_incremental_load_ingests_each_file_once_regardless_of_mtime(
    tarmac, inbox, tmp_path, capsys, age
):
    command = ["increment", "--config", write_settings(inbox), "--root", tmp_path]
    assert tarmac(*command) == 0
    write_backdated_file(inbox / "second.csv", make_csv_text(report("F3")), age)
    assert tarmac(*command) == tarmac(*command) == 0
    row_counts = re.findall(
        r"rows_appended=(\d), silver_rows=(\d)", capsys.readouterr().out
    )
    assert row_counts == [("2", "2"), ("1", "3"), ("0", "3")]


def test_incremental_load_without_files_only_logs_gold_checks(spark, tarmac, tmp_path):
    empty_dir = tmp_path / "empty"
    root = tmp_path / "tables"
    empty_dir.mkdir()
    assert (
        tarmac("increment", "--config", write_settings(empty_dir), "--root", root) == 0
    )
    assert [table.name for table in root.iterdir()] == ["quality_log"]
    assert values(spark.read.parquet(f"{root}/quality_log"), "stage") == ["gold"] * 5


def test_hourly_job_fails_quality_gate_then_catches_up_and_detects_stale_feed(
    spark, tarmac, inbox, tmp_path, capsys
):
    def run_at(hour):
        sink_args = ["--root", tmp_path / "tables", "--database", "hourly"]
        exit_code = tarmac(
            "scheduled",
            "--config",
            write_settings(inbox),
            *sink_args,
            "--at",
            f"2025-01-01T{hour}",
        )
        return exit_code, capsys.readouterr().err.rpartition(" ")[2].strip()

    spark.sql("CREATE DATABASE hourly")
    (inbox / "correction.csv").write_text(make_csv_text(report("F2", delay_min="9")))
    assert run_at(13) == (1, "silver.silver_to_bronze_row_difference_rate")
    assert not spark.catalog.tableExists("hourly.gold_hourly_volume")

    write_backdated_file(
        inbox / "more.csv", make_csv_text(*(report(f"G{n}") for n in range(30))), 10**9
    )
    (inbox / "short.csv").write_text("flight_id\nF9\n")
    assert run_at(14) == run_at(14) == (0, "")
    assert values(spark.table("hourly.gold_hourly_volume"), "scheduled_flights") == [32]
    assert run_at(15) == (1, "gold.silver_to_gold_freshness_minutes")
    assert spark.table("hourly.quality_log").count() == 14 + 1 + 19 + 19


def test_irregular_csv_parses_identically_at_every_entry_point(spark, tarmac, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "odd.csv").write_bytes(
        "\ufeffdest,remarks,flight_id,origin,status,"
        "scheduled_dep,actual_dep,delay_min,pax_count\r\n"
        'BBB,"de-iced,\r\n""twice""\nat the gate",F1,AAA,DELAYED,2025-01-01 12:00:00,,20,7\r\n'
        "CCC,,F2,AAA,ON_TIME,2025-01-01 13:00:00,,0,9\r\n".encode()
    )
    commands = {
        "run": ["--config", write_settings(input_dir)],
        "increment": ["--config", write_settings(input_dir)],
        "folders": ["--input", input_dir],
        "stream": ["silver", "--input", input_dir],
    }
    for command, args in commands.items():
        assert tarmac(command, *args, "--root", tmp_path / command) == 0
        flights_df = spark.read.parquet(f"{tmp_path}/{command}/silver_flights")
        assert values(flights_df, "flight_id", "dest", "pax_count") == [
            ("F1", "BBB", 7),
            ("F2", "CCC", 9),
        ]
    for argv in ["dashboard", "--input", input_dir], [
        "publish",
        "--root",
        tmp_path / "increment",
    ]:
        assert tarmac(*argv, "--output", tmp_path / "model") == 0
        routes_df = spark.read.json(f"{tmp_path}/model/routes")
        assert values(routes_df, "dest", "passenger_count") == [("BBB", 7), ("CCC", 9)]


def test_silver_stream_ingests_new_csv_files_from_directory(
    spark, tarmac, inbox, tmp_path
):
    command = ["stream", "silver", "--input", inbox, "--root", tmp_path]
    assert tarmac(*command) == 0
    (inbox / "second.csv").write_text(make_csv_text(report("F2", delay_min="9")))
    (inbox / "short.csv").write_text("flight_id\nF9\n")
    assert tarmac(*command) == 0
    [rejection] = values(
        layers.RejectedFileStream(spark, str(tmp_path)).result(), "details"
    )
    assert "short.csv" in rejection
    flights_df = layers.SilverStream(spark, str(tmp_path)).result()
    assert values(flights_df, "delay_min", "reports") == [(5, 1), (9, 2)]


def test_bronze_stream_rejects_unreadable_files(spark, tarmac, inbox, tmp_path):
    # Synthetic bytes that are not valid UTF-8.
    (inbox / "second.csv").write_bytes(b"\xff\xfe")
    assert tarmac("stream", "bronze", "--input", inbox, "--root", tmp_path) == 0
    outcomes_df = layers.BronzeStream(spark, str(tmp_path)).result()
    assert values(outcomes_df, "outcome", "bronze_rows") == [
        ("loaded", 2),
        ("refused", 0),
    ]


def test_query_writes_result_to_output_path(spark, tarmac, odd_data, tmp_path):
    output_dir = tmp_path / "routes"
    assert (
        tarmac("query", "top_delay_routes", "--data", odd_data, "--output", output_dir)
        == 0
    )
    assert values(spark.read.parquet(str(output_dir)), "delay_rank") == list(
        range(1, 11)
    )


def test_unknown_query_exits_with_usage_error(tarmac, capsys):
    with pytest.raises(SystemExit):
        tarmac("query", "best_routes", "--data", "anywhere")
    assert "no query called 'best_routes'" in capsys.readouterr().err
