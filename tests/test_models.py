"""ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tarmac.models import delays, forecast, outliers, timetables
from tarmac.operators import gold
from tarmac.queries import models
from tarmac.queries.models import HOLDOUT_START
from tests.support import (
    make_flight,
    is_operated,
    make_silver_df,
    read_table_rows,
    values,
)

CUTOFF = datetime(2025, 1, 29)


def scheduled_flights(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "flight_history")
        if row["scheduled_dep_ts"]
    ]


def get_training_delays(data_dir):
    train_rows = (
        row
        for row in scheduled_flights(data_dir)
        if row["scheduled_dep_ts"] < HOLDOUT_START
    )
    return np.array([row["delay_min"] for row in train_rows if is_operated(row)])


def test_delay_risk_meets_min_auc_and_beats_base_rate_on_holdout(spark, supplied_data):
    scored_pdf = models.delay_risk_model(spark, supplied_data).dropna().toPandas()
    risk = scored_pdf.delay_probability
    is_delayed = scored_pdf.is_delayed.astype(bool)
    roc_auc = (risk.rank()[is_delayed].mean() - (is_delayed.sum() + 1) / 2) / (
        ~is_delayed
    ).sum()
    base_rate = (get_training_delays(supplied_data) > 15).mean()
    assert roc_auc >= 0.65
    assert ((risk - is_delayed) ** 2).mean() < ((base_rate - is_delayed) ** 2).mean()


def test_expected_delay_beats_mean_baseline_on_holdout(spark, supplied_data):
    scored_pdf = models.delay_minutes_model(spark, supplied_data).dropna().toPandas()
    mse = ((scored_pdf.predicted_delay_min - scored_pdf.actual_delay_min) ** 2).mean()
    baseline_mse = (
        (get_training_delays(supplied_data).mean() - scored_pdf.actual_delay_min) ** 2
    ).mean()
    assert mse <= 0.99 * baseline_mse


def test_every_holdout_flight_gets_a_finite_prediction(spark, odd_data):
    holdout_ids = sorted(
        row["flight_id"]
        for row in scheduled_flights(odd_data)
        if row["scheduled_dep_ts"] >= HOLDOUT_START
    )
    risks = values(
        models.delay_risk_model(spark, odd_data), "flight_id", "delay_probability"
    )
    delay_rows = models.delay_minutes_model(spark, odd_data).collect()
    assert (
        [flight_id for flight_id, _ in risks]
        == sorted(row.flight_id for row in delay_rows)
        == holdout_ids
    )
    assert all(0 <= risk <= 1 for _, risk in risks)
    assert all(math.isfinite(row.predicted_delay_min) for row in delay_rows)


@pytest.mark.parametrize(
    "predict, default", [(delays.delay_risk, 0.5), (delays.expected_delay, 0)]
)
def test_predicts_default_when_training_data_has_no_operated_flights(
    spark, predict, default
):
    flights = [
        make_flight("old", status="CANCELLED"),
        make_flight("new", day=40, status=None),
    ]
    [(_, prediction, label)] = predict(make_silver_df(spark, flights), CUTOFF).collect()
    assert (prediction, label) == (default, None)


@pytest.mark.parametrize("predict", [delays.delay_risk, delays.expected_delay])
def test_predictions_use_only_route_and_scheduled_time(spark, predict):
    train_rows = [make_flight(f"A{day}", day, delay_min=40) for day in range(28)]
    train_rows += [
        make_flight(f"C{day}", day, origin="CCC", delay_min=0) for day in range(28)
    ]
    holdout_rows = [
        make_flight("late route", 30),
        make_flight(
            "late route, other outcome",
            30,
            delay_min=900,
            status="CANCELLED",
            pax_count=1,
        ),
        make_flight("unseen route", 30, origin="NEW"),
        make_flight("punctual route", 30, origin="CCC"),
    ]
    scored_df = predict(make_silver_df(spark, train_rows + holdout_rows), CUTOFF)
    predictions = {
        flight_id: prediction for flight_id, prediction, _ in scored_df.collect()
    }
    assert predictions["late route"] == predictions["late route, other outcome"]
    assert (
        predictions["late route"]
        > predictions["unseen route"]
        > predictions["punctual route"]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, supplied_data):
    forecast_pdf = models.passenger_forecast(spark, supplied_data).toPandas()
    abs_error = (
        (forecast_pdf.forecast_passengers - forecast_pdf.actual_passengers).abs().sum()
    )
    assert (
        abs_error
        <= 0.95
        * (forecast_pdf.naive_passengers - forecast_pdf.actual_passengers).abs().sum()
    )


def test_forecast_has_actual_and_naive_counts_for_every_origin_and_day(spark, any_data):
    passengers = Counter()
    for row in scheduled_flights(any_data):
        passengers[row["origin"], row["scheduled_dep_ts"].date()] += (
            row["pax_count"] or 0
        )
    start = HOLDOUT_START.date()
    expected = [
        (
            origin,
            day,
            passengers[origin, day],
            passengers[origin, start + timedelta(offset % 7 - 7)],
        )
        for origin in sorted({origin for origin, day in passengers if day < start})
        for offset, day in enumerate(start + timedelta(offset) for offset in range(14))
    ]
    rows = sorted(models.passenger_forecast(spark, any_data).collect())
    assert [
        (origin, day, actual, naive) for origin, day, _, actual, naive in rows
    ] == expected
    assert all(0 <= row.forecast_passengers < math.inf for row in rows)


def test_forecast_follows_weekly_seasonality_and_ignores_flights_after_cutoff(spark):
    flights = [
        make_flight(f"F{day}", day, pax_count=100 + 10 * (day % 7)) for day in range(28)
    ]
    flights.append(make_flight("later", 29, pax_count=5000))
    counters_df = gold.with_counters(make_silver_df(spark, flights))
    rows = sorted(forecast.forecast_passengers(counters_df, CUTOFF.date(), 7).collect())
    assert [row.forecast_passengers for row in rows] == pytest.approx(
        range(100, 170, 10)
    )


def test_timetable_clusters_report_correct_profiles_and_centroid_distances(
    spark, any_data
):
    counts = defaultdict(lambda: np.zeros(24))
    for row in scheduled_flights(any_data):
        counts[row["origin"], row["dest"]][row["scheduled_dep_ts"].hour] += 1
    profiles = {
        route: hourly / hourly.sum()
        for route, hourly in counts.items()
        if hourly.sum() >= 30
    }

    actual = {
        row[:2]: row for row in models.route_profile_clusters(spark, any_data).collect()
    }
    assert actual.keys() == profiles.keys()
    for route, row in actual.items():
        cluster_profiles = [
            profiles[other] for other in actual if actual[other].cluster == row.cluster
        ]
        assert (row.flights, row.peak_hour) == (
            counts[route].sum(),
            counts[route].argmax(),
        )
        assert row.distance == pytest.approx(
            math.dist(profiles[route], np.mean(cluster_profiles, axis=0))
        )


def test_four_timetable_clusters_explain_at_least_half_of_the_variance(
    spark, supplied_data
):
    cluster_rows = models.route_profile_clusters(spark, supplied_data).collect()
    flights_df = make_silver_df(spark, read_table_rows(supplied_data, "flight_history"))
    profiles = np.array(
        [row.profile for row in timetables.hour_profiles(flights_df).collect()]
    )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert {row.cluster for row in cluster_rows} == {0, 1, 2, 3}
    assert sum(row.distance**2 for row in cluster_rows) <= total_sum_of_squares / 2


@pytest.mark.parametrize("hours", [(6, 6), (6, 6, 20)])
def test_identical_profiles_share_a_timetable_cluster(spark, hours):
    flights = [
        make_flight(dest=f"D{i}", scheduled_dep_ts=datetime(2025, 1, 1, hour))
        for i, hour in enumerate(hours)
    ]
    cluster_rows = timetables.cluster_timetables(
        make_silver_df(spark, flights * 30)
    ).collect()
    assert [row.distance for row in cluster_rows] == [0] * len(hours)
    assert len({row.cluster for row in cluster_rows}) == len(set(hours))


def test_outlier_model_detects_injected_anomalies_and_their_main_factor(spark):
    rng = np.random.default_rng(3)
    anomalies = {
        10: {"delay_min": 150},
        20: {"status": "CANCELLED"},
        30: {"pax_count": 3},
    }
    flights = []
    for route, day, i in np.ndindex(10, 60, 6):
        base_fields = {
            "delay_min": 7 if route == 1 else int(rng.normal(8, 10)),
            "pax_count": int(rng.normal(150, 15)),
            "status": "CANCELLED" if rng.random() < 0.05 else "ON_TIME",
        }
        fields = base_fields | (anomalies.get(day, {}) if route == 0 else {})
        flights.append(
            make_flight(f"F{route}-{day}-{i}", day, dest=f"D{route}", **fields)
        )

    route_days_df = gold.route_days(gold.with_counters(make_silver_df(spark, flights)))
    scored = sorted(
        outliers.route_day_outliers(route_days_df).collect(),
        key=lambda row: -row.outlier_score,
    )
    assert len(scored) == 600
    assert {(row.dest, row.flight_date, row.main_factor) for row in scored[:3]} == {
        ("D0", date(2025, 1, 11), "delay"),
        ("D0", date(2025, 1, 21), "cancellation"),
        ("D0", date(2025, 1, 31), "passenger"),
    }
    assert all(row.is_outlier for row in scored[:3])
    assert {row.delay_score for row in scored if row.dest == "D1"} == {0}
    assert not any(row.is_outlier for row in scored[12:])


def test_every_route_day_gets_a_finite_score_and_few_are_flagged(spark, any_data):
    scored = models.route_day_outlier_model(spark, any_data).collect()
    assert all(math.isfinite(row.outlier_score) for row in scored)
    expected_keys = {
        (
            row["scheduled_dep_ts"] and row["scheduled_dep_ts"].date(),
            row["origin"],
            row["dest"],
        )
        for row in read_table_rows(any_data, "flight_history")
    }
    assert (len(scored), {row[:3] for row in scored}) == (
        len(expected_keys),
        expected_keys,
    )
    assert sum(row.is_outlier for row in scored) <= 0.02 * len(scored)


def test_route_without_history_falls_back_to_network_baseline(spark):
    history = [make_flight(f"F{day}", day, delay_min=day % 10) for day in range(60)]
    new_route_flights = [
        make_flight("calm", dest="CALM"),
        make_flight("stuck", dest="STUCK", delay_min=900),
    ]
    route_days_df = gold.route_days(
        gold.with_counters(make_silver_df(spark, history + new_route_flights))
    )
    actual = values(
        outliers.route_day_outliers(route_days_df),
        "dest",
        "compared_with",
        "is_outlier",
    )
    assert actual[-3:] == [
        ("BBB", "route", False),
        ("CALM", "network", False),
        ("STUCK", "network", True),
    ]


def test_single_cancellation_alone_is_not_an_outlier(spark, supplied_data):
    outlier_rows = (
        models.route_day_outlier_model(spark, supplied_data)
        .where("is_outlier")
        .collect()
    )
    assert {"delay", "cancellation"} <= {row.main_factor for row in outlier_rows}
    for row in outlier_rows:
        cancelled_count = round(row.cancellation_rate * row.scheduled_flights)
        assert (
            cancelled_count > 1 or math.hypot(row.delay_score, row.passenger_score) > 2
        )
