"""Tests for the dashboard's JSON model."""

import json
from pathlib import Path

import pytest

from tarmac.plans.dashboard import LIST_SECTIONS, build_dashboard_model
from tarmac.session import session_setting
from tarmac.sources.datasets import table_path
from tests.support import make_csv_text, report


def read_model(path):
    """Read the model one file at a time, as a client without Spark would."""
    model = json.loads(Path(path, "summary.json").read_bytes())
    for section in LIST_SECTIONS:
        part_files = sorted(Path(path, section).glob("part-*"))
        model[section] = [
            json.loads(line)
            for file in part_files
            for line in file.read_bytes().splitlines()
        ]
    return model


@pytest.fixture(scope="module")
def model(spark, odd_data, tmp_path_factory):
    feed_path = table_path(odd_data, "flight_feed")
    out_dir = tmp_path_factory.mktemp("dashboard")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        build_dashboard_model(spark, feed_path, str(out_dir))
    assert len(list(out_dir.glob("routes/part-*"))) > 1
    return read_model(out_dir)


def test_trends_routes_and_anomalies_are_sorted(model):
    for series in (
        model["trend"],
        *(route["trend"] for route in model["route_trends"]),
    ):
        dates = [point["flight_date"] for point in series]
        assert dates == sorted(set(dates))
    assert "2025-02-10" in {point["flight_date"] for point in model["trend"]}

    labels = [route["route"] for route in model["route_trends"]]
    delays = [route["avg_delay_min"] for route in model["routes"]]
    abs_z_scores = [abs(anomaly["delay_z_score"]) for anomaly in model["anomalies"]]
    assert labels == sorted(labels)
    assert delays == sorted(delays, reverse=True)
    assert abs_z_scores == sorted(abs_z_scores, reverse=True)


def test_summary_totals_match_list_sections(model):
    kpis, counts = model["kpis"], model["counts"]
    assert (kpis["days"], kpis["routes"]) == (len(model["trend"]), len(model["routes"]))
    assert counts["silver_rows"] == sum(
        route["scheduled_flights"] for route in model["routes"]
    )
    assert counts["route_trend_points"] == sum(
        route["points"] for route in model["route_trends"]
    )
    assert counts["anomalies"] == len(model["anomalies"]) > 0


def test_model_includes_all_checks_with_display_fields(model):
    assert len(model["checks"]) == 19
    assert model["checks"][-2] == {
        "layer": "gold",
        "check_name": "silver_to_gold_freshness_minutes",
        "check_value": 0,
        "threshold": 60,
        "passed": True,
        "severity": "ERROR",
        "display_type": "minutes",
    }


def test_empty_source_overwrites_model_with_empty_lists(spark, tmp_path):
    source_path = tmp_path / "flights.csv"
    for reports in [report()], []:
        source_path.write_text(make_csv_text(*reports))
        build_dashboard_model(spark, str(source_path), str(tmp_path))
    result = read_model(tmp_path)
    assert [
        result[name] for name in ("trend", "routes", "route_trends", "anomalies")
    ] == [[]] * 4
    assert result["kpis"]["first_date"] is None
    assert source_path.exists()
