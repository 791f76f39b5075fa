"""Test report queries against hand-calculated expected values on a small dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tarmac.config import Limits, RunConfig
from tarmac.operators import alerts, gold, scores
from tarmac.queries import airports, anomalies, dashboard, quality, quality_log
from tarmac.queries import report as bi
from tarmac.sources.datasets import SCHEMAS
from tests.support import (
    NOON,
    make_flight,
    report,
    make_silver_df,
    values,
    write_dataset,
)

STEADY = "AAA → BBB"
MIXED = "AAA → CCC"
LOOP = "BBB → BBB"


def make_january_date(day):
    return date(2025, 1, day)


def hours(offset):
    return NOON + timedelta(hours=offset)


def record(
    run_id, hour_offset, passed, value, name="Bronze null rate", severity="ERROR"
):
    fields = {
        "stage": "bronze",
        "check_name": name,
        "check_value": value,
        "severity": severity,
    }
    return {
        "run_id": run_id,
        "checked_at": hours(hour_offset),
        "passed": passed,
        **fields,
    }


def settings(config_id, threshold_minutes):
    config = RunConfig(
        "inbox", limits=Limits(on_time_delay_threshold_minutes=threshold_minutes)
    )
    return {"config_id": config_id, "document": config.to_json()}


TABLES = {
    "flight_history": [
        # Exactly 11 days, the minimum sample size for a day to be flagged as anomalous.
        *(make_flight(f"B{day}", day, delay_min=0) for day in range(10)),
        make_flight("B10", 10, delay_min=110, status="DELAYED"),
        # Service gaps of 7 and 6 days, tied peak hours, and a null scheduled departure.
        make_flight("C1", dest="CCC", scheduled_dep_ts=hours(-4), delay_min=15),
        make_flight(
            "C2", dest="CCC", scheduled_dep_ts=hours(-3), delay_min=45, pax_count=None
        ),
        make_flight(
            "C3",
            dest="CCC",
            scheduled_dep_ts=hours(-3),
            delay_min=0,
            status="CANCELLED",
        ),
        make_flight("C4", 8, dest="CCC", delay_min=-5, pax_count=50),
        make_flight(
            "C5", 15, dest="CCC", delay_min=61, pax_count=50, status="DIVERTED"
        ),
        make_flight(
            "C6", dest="CCC", scheduled_dep_ts=None, delay_min=20, pax_count=10
        ),
        make_flight(
            "L1",
            origin="BBB",
            status="CANCELLED",
            pax_count=None,
            silver_loaded_at=hours(2148),
        ),
    ],
    "report_filters": [
        {"filter_id": 1},
        {"filter_id": 2, "route": MIXED, "origin": "BBB"},
        {"filter_id": 3, "route": STEADY.lower(), "origin": "aaa"},
        {
            "filter_id": 4,
            "date_from": make_january_date(11),
            "date_to": make_january_date(1),
            "search_text": "%",
        },
        {
            "filter_id": 5,
            "date_from": make_january_date(11),
            "date_to": make_january_date(11),
            "search_text": " 01-11 Aaa\t",
        },
    ],
    "run_configs": [
        settings(1, 15),
        settings(2, 15),
        settings(3, 14),
        {"config_id": 4},
    ],
    "quality_history": [
        *[record("a", 0, False, 1.0)] * 2,
        record("a", 0, False, 9.0, name="duplicates", severity="INFO"),
        record("b", 2, False, 3.0),
        record("c", 2, True, 2.0),
        record("d", 7 * 24, False, 6.0),
        record("e", 8 * 24, True, 3.0),
        record("f", 8 * 24, False, math.inf),
    ],
    "flight_feed": [
        *[report("twice")] * 2,
        report("corrected", origin=" aaa", delay_min="+5"),
        report("corrected", dest=None, delay_min="9", delivered_at=hours(-0.5)),
        report(" ", scheduled_dep="2025-02-30 12:00:00", delay_min="n/a"),
    ],
}

# Test cases as (query, row filter, space-separated columns, expected rows in sorted order).
EXAMPLES = [
    (
        dashboard.network_kpis,
        "true",
        "*",
        [
            (
                18,
                16,
                2,
                12,
                1410,
                246 / 16,
                0.75,
                1 / 9,
                make_january_date(1),
                make_january_date(16),
                12,
                3,
            )
        ],
    ),
    (
        dashboard.on_time_trend,
        "on_time_pct < 1",
        "*",
        [
            (make_january_date(1), 3, 2, 2 / 3),
            (make_january_date(11), 1, 0, 0),
            (make_january_date(16), 1, 0, 0),
        ],
    ),
    (
        dashboard.route_summary,
        "true",
        "delay_rank route avg_delay_min passenger_count",
        [(1, MIXED, 27.2, 310), (2, STEADY, 10, 1100), (3, LOOP, 0, 0)],
    ),
    (
        dashboard.top_delay_routes,
        "true",
        "delay_rank operated_flights",
        [(1, 5), (2, 11), (3, 0)],
    ),
    (
        dashboard.route_trends,
        "points < 11",
        "route trend.on_time_pct",
        [(MIXED, [0.5, 1, 0])],
    ),
    (
        dashboard.rolling_route_on_time,
        "day(flight_date) > 10",
        "operated_7d on_time_pct_7d operated_prior_7d on_time_pct_prior_7d",
        [(1, 0, 1, 1), (7, 6 / 7, 4, 1)],
    ),
    (
        dashboard.route_service_gaps,
        "true",
        "*",
        [("AAA", "CCC", make_january_date(2), make_january_date(8), 7, 3)],
    ),
    (
        dashboard.route_focus,
        "filter_id < 4",
        "filter_id shown_route scheduled_flights trend_days flagged_days",
        [(1, "all", 18, 12, 1), (2, MIXED, 6, 3, 0), (3, "all", 18, 12, 0)],
    ),
    (
        dashboard.anomaly_search,
        "true",
        "filter_id position matches",
        [(1, 1, 1), (5, 1, 1)],
    ),
    (
        bi.bi_kpi_cards,
        "true",
        "filter_id route_days avg_delay_min anomalous_route_days",
        [
            (1, 16, 14.4, 1),
            (2, 4, 26.5, 0),
            (3, 0, None, 0),
            (4, 0, None, 0),
            (5, 1, 110, 1),
        ],
    ),
    (
        bi.bi_on_time_trend,
        "filter_id < 4 and coalesce(day(flight_date), 1) = 1",
        "*",
        [
            (1, None, 1, 0),
            (1, make_january_date(1), 3, 0.75),
            (2, None, 1, 0),
            (2, make_january_date(1), 1, 0.5),
        ],
    ),
    (bi.bi_route_comparison, "true", "delay_rank avg_delay_min", [(1, 26.5), (2, 10)]),
    (
        bi.bi_passengers_by_hour,
        "not scheduled_dep_hour <=> 8",
        "*",
        [
            (1, None, 1, 10),
            (1, 9, 2, 100),
            (1, 12, 14, 1200),
            (2, 12, 1, None),
            (5, 12, 1, 100),
        ],
    ),
    (
        bi.bi_measure_cube,
        "flight_date is null and origin is null",
        "level route_days avg_delay_min passenger_throughput",
        [("date", 1, 20, 10), ("total", 16, 14.4, 1410)],
    ),
    (
        bi.calendar_model,
        "day(calendar_date) in (1, 15, 17)",
        "iso_weekday route_days avg_delay_min scheduled_flights passenger_throughput",
        [(3, 0, None, 0, None), (3, 3, 15, 5, 300)],
    ),
    (
        anomalies.anomaly_alerts,
        "true",
        "alert_rank flight_date delay_z_score",
        [(1, make_january_date(11), 3.015)],
    ),
    (anomalies.top_anomaly_alerts, "true", "alert_rank route", [(1, STEADY)]),
    (
        anomalies.route_attention_list,
        "true",
        "position flagged_days avg_delay_min",
        [(1, 1, 110)],
    ),
    (anomalies.anomaly_flight_drilldown, "true", "flight_id position", [("B10", 1)]),
    (
        anomalies.route_zscore_unrounded,
        "delay_anomaly_flag",
        "delay_z_score differs_from_gold",
        [(round(10 / math.sqrt(11), 6), False)],
    ),
    (
        airports.airport_daily_performance,
        "airport = 'BBB' and day(flight_date) in (1, 11)",
        "*",
        [
            ("BBB", make_january_date(1), 1, 2, None, 1, 100, 0, 0),
            ("BBB", make_january_date(11), 0, 1, None, 0, 100, 0, 1),
        ],
    ),
    (
        airports.airport_peak_hours,
        "day(flight_date) = 1",
        "origin peak_hour day_passengers peak_share",
        [("AAA", 8, 300, 1 / 3), ("BBB", 12, 0, None)],
    ),
    (
        airports.delay_bucket_distribution,
        "flights > 1",
        "delay_bucket flights passengers",
        [
            ("Delayed (16-60m)", 2, 10),
            ("Delayed (60m+)", 2, 150),
            ("On time (<=15m)", 11, 1100),
        ],
    ),
    (airports.origin_freshness, "passed", "origin freshness_minutes", [("BBB", 45)]),
    (
        airports.on_time_by_config,
        "origin = 'AAA' or config_id = 3",
        "config_id on_time_pct delayed_flights",
        [(1, 0.75, 4), (2, 0.75, 4), (3, None, 0), (3, 11 / 16, 5)],
    ),
    (
        quality_log.quality_alerts,
        "true",
        "run_id failed_count checks",
        [("a", 1, 2), ("b", 1, 1), ("d", 1, 1), ("f", 1, 1)],
    ),
    (
        quality_log.quality_scorecard,
        "stage is null",
        "check_date checks checks_passed",
        [
            (None, 7, 2),
            (make_january_date(1), 4, 1),
            (make_january_date(8), 1, 0),
            (make_january_date(9), 2, 1),
        ],
    ),
    (
        quality_log.quality_check_display,
        "true",
        "display_name display_type check_value passed",
        [("duplicates", "count", 9, False), ("null rate", "percent", None, False)],
    ),
    (
        quality_log.quality_failure_streaks,
        "check_name != 'duplicates'",
        "started_at failures recovered_at",
        [(NOON, 2, hours(2)), (hours(7 * 24), 2, hours(8 * 24))],
    ),
    (
        quality_log.quality_metric_drift,
        "check_name != 'duplicates'",
        "check_date mean_value baseline_value drift_ratio",
        [
            (make_january_date(1), 2, None, None),
            (make_january_date(8), 6, 2, 3),
            (make_january_date(9), 3, 6, 0.5),
        ],
    ),
    (
        quality.silver_rejected_rows,
        "flight_id != 'twice' or reason != 'superseded'",
        "flight_id reason",
        [
            ("", "missing_flight_id"),
            ("corrected", "missing_dest"),
            ("corrected", "superseded"),
        ],
    ),
    (
        quality.duplicate_conflicts,
        "true",
        "*",
        [("corrected", 2, 2, "dest, delay_min", 5, 9), ("twice", 2, 1, "", 5, 5)],
    ),
    (
        quality.parse_failure_profile,
        "unreadable_rows + altered_rows > 0",
        "*",
        [
            ("delay_min", 5, 0, 1, 1),
            ("origin", 5, 0, 0, 1),
            ("scheduled_dep", 5, 0, 1, 0),
        ],
    ),
    (
        quality.late_arrival_profile,
        "true",
        "*",
        [(None, 1, None), (-1, 1, 0.25), (0, 3, 1)],
    ),
    (
        quality.layer_reconciliation,
        "true",
        "flight_date bronze_rows silver_rows balanced",
        [(None, 1, 0, True), (make_january_date(1), 4, 1, True)],
    ),
    (
        quality.delay_consistency_audit,
        "not delay_mismatch or unknown_status",
        "flight_id status_mismatch cancelled_but_departed",
        [("C5", False, False), ("C6", True, False), ("L1", False, True)],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per query, run concurrently because each is too small to use all cores."""
    dataset = write_dataset(
        tmp_path_factory.mktemp("small"), dict.fromkeys(SCHEMAS, []) | TABLES
    )

    def run_query(query, predicate, columns):
        result_df = query(spark, dataset).filter(predicate).select(*columns.split())
        return values(result_df, *result_df.columns)

    with ThreadPoolExecutor(6) as pool:
        yield {
            example[0]: pool.submit(run_query, *example[:-1]) for example in EXAMPLES
        }


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_query_returns_expected_rows(results, example):
    query, *_, expected = example
    assert results[query].result() == expected


def make_daily_gold_df(spark, **delays_by_dest):
    """Build a daily Gold DataFrame from (day, delay) pairs for each destination."""
    flights = [
        make_flight(day=day, dest=dest, delay_min=delay)
        for dest, delays in delays_by_dest.items()
        for day, delay in dict(delays).items()
    ]
    return gold.route_days(gold.with_counters(make_silver_df(spark, flights)))


def test_trailing_z_score_requires_7_of_previous_28_days(spark):
    daily_df = make_daily_gold_df(
        spark, BBB=[*enumerate([0, 2, 0, 2, 0, 2, 1, 4]), (35, 0)]
    )
    scored_df = scores.compute_trailing_z_scores(daily_df).filter(
        "flight_date > '2025-01-06'"
    )
    actual = values(scored_df, "baseline_days", "trailing_z_score", "anomaly_flag")
    assert actual == [(1, None, False), (6, None, False), (7, 3, True)]


def test_mad_anomalies_require_11_days_and_nonzero_mad(spark):
    delays = list(enumerate([*range(10), 100]))
    daily_df = make_daily_gold_df(
        spark, BBB=delays, TEN=delays[1:], FLAT=enumerate([0] * 10 + [100])
    )
    actual = values(
        scores.detect_mad_anomalies(daily_df),
        "dest",
        "median_delay_min",
        "mad",
        "robust_score",
    )
    assert actual == [("BBB", 5, 3, pytest.approx(0.6745 * 95 / 3))]


def test_delay_trend_regresses_on_calendar_days(spark):
    rising_delays = [(day, 3 + 2 * day) for day in range(0, 33, 3)]
    daily_df = make_daily_gold_df(
        spark, BBB=rising_delays, TEN=rising_delays[1:], FLAT=enumerate([7] * 11)
    )
    actual = values(
        scores.fit_delay_trends(daily_df),
        "intercept_min",
        "slope_min_per_day",
        "r_squared",
    )
    assert actual == [(3, 2, 1), (7, 0, None)]


def test_merges_consecutive_alerts_and_breaks_peak_ties_by_earliest_date(spark):
    delays = dict.fromkeys(range(60), 0) | {4: -90, 5: 90, 7: 90, 20: -90}
    actual = values(
        alerts.merge_consecutive_alerts(make_daily_gold_df(spark, BBB=delays)),
        "peak_date",
        "days",
    )
    assert actual == [
        (make_january_date(5), 2),
        (make_january_date(8), 1),
        (make_january_date(21), 1),
    ]
