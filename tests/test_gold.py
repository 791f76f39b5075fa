"""Tests for Gold tables, anomaly scores and derived metrics against hand-computed values."""

from tarmac.config import Limits
from tarmac.operators import gold, report, scores, summaries
from tests.support import NOON, make_flight, make_silver_df, values


def daily(spark, flights, **limits):
    return gold.daily_route_performance(
        make_silver_df(spark, flights), Limits(**limits)
    )


def route(dest, delays):
    return [
        make_flight(f"{dest}{n}", n, dest=dest, delay_min=delay)
        for n, delay in enumerate(delays)
    ]


def test_null_status_counts_as_neither_operated_nor_cancelled(spark):
    flights = [
        make_flight("on time", delay_min=15),
        make_flight("late", delay_min=16, status=""),
        make_flight("cancelled", delay_min=500, status="CANCELLED"),
        make_flight("unknown", delay_min=500, status=None, pax_count=None),
    ]
    [row] = daily(spark, flights).collect()
    assert row[3:12] == (4, 2, 1, 300, 15.5, 1, "AAA → BBB", 0.5, 0.25)


def test_day_without_operated_flights_has_null_average_and_zero_z_score(spark):
    flights = [
        *route("BBB", [1, 2]),
        make_flight("C", 9, status="CANCELLED", pax_count=None),
    ]
    row = max(daily(spark, flights).collect())
    assert row[3:] == (1, 0, 1, None, None, 0, "AAA → BBB", None, 1.0, 0.0, False)


def test_average_delay_rounds_half_away_from_zero(spark):
    flights = [
        make_flight(f"{dest}{i}", dest=dest, delay_min=delay if i == 0 else 0)
        for dest, delay in {"A": 57, "B": -57, "C": 201}.items()
        for i in range(200)
    ]
    assert values(daily(spark, flights), "avg_delay_min") == [-0.29, 0.29, 1.01]


def test_single_outlier_is_flagged_only_with_at_least_eleven_days(spark):
    flights = [
        *route("TEN", [0] * 9 + [90]),
        *route("ELEVEN", [0] * 10 + [90]),
        *route("EARLY", [0] * 255 + [-9]),
        *route("CONSTANT", [2**31 - 1] * 12),
        *route("ONCE", [90]),
    ]
    df = daily(spark, flights).filter(
        "abs(delay_z_score) > 1 OR dest IN ('CONSTANT', 'ONCE')"
    )
    assert set(values(df, "dest", "delay_z_score", "delay_anomaly_flag")) == {
        ("TEN", 2.846, False),
        ("ELEVEN", 3.015, True),
        ("EARLY", -15.938, True),
        ("CONSTANT", 0.0, False),
        ("ONCE", 0.0, False),
    }


def test_thresholds_control_on_time_count_and_anomaly_flag(spark):
    limits = {"on_time_delay_threshold_minutes": 20, "z_score_threshold": 1.0}
    daily_df = daily(spark, route("BBB", [10, 20, 30]), **limits)
    actual = values(daily_df, "avg_delay_min", "on_time_flights", "delay_anomaly_flag")
    assert actual == [(10, 1, True), (20, 1, False), (30, 0, True)]


def test_null_scheduled_times_aggregate_to_one_hourly_row_per_route(spark):
    unscheduled = {"scheduled_dep_ts": None, "pax_count": None, "delay_min": 16}
    flights = [
        make_flight(),
        make_flight("F2", **unscheduled),
        make_flight("F3", status=None, **unscheduled),
    ]
    hourly_df = gold.hourly_volume(make_silver_df(spark, flights))
    assert values(hourly_df, *hourly_df.columns[:-1]) == [
        (None, None, "AAA", "BBB", 2, None, 2),
        (NOON.date(), 12, "AAA", "BBB", 1, 100, 0),
    ]


def test_report_weights_by_day_and_dashboard_weights_by_flight(spark):
    flights = [
        *(make_flight(f"F{n}", delay_min=0) for n in range(3)),
        make_flight("F4", 1, delay_min=40),
    ]
    daily_df = gold.route_days(gold.with_counters(make_silver_df(spark, flights)))
    assert values(report.measures(daily_df), "avg_delay_min", "on_time_pct") == [
        (20, 0.5)
    ]
    assert values(summaries.network_kpis(daily_df), "avg_delay_min", "on_time_pct") == [
        (10, 0.75)
    ]


def test_sigma_clipping_detects_anomalies_masked_by_larger_outliers(spark):
    outliers = [10**power for power in range(9, 1, -1)]
    df = scores.detect_sigma_clipped_anomalies(
        daily(spark, route("BBB", [0, 1] * 10 + outliers))
    )
    assert values(df, "round_no", "avg_delay_min") == list(enumerate(outliers, start=1))
