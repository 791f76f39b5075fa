"""Streaming jobs: crash recovery, batch replay and late-arriving data."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarmac.queries import streams, streams_sql
from tarmac.streaming import layers, monitors, volume
from tests.support import (
    NOON,
    make_arrow_table,
    make_csv_text,
    make_flight,
    report,
    run_sql,
    make_silver_df,
    crash_before_commit,
    values,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes an input file and runs a job until it has caught up.

    If ``stop_at`` is given, the job crashes once before committing that table and is restarted.
    """
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_and_process(job, *rows, stop_at=None):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, job.schema), landing_dir / file_name)
        if stop_at:
            with crash_before_commit(stop_at), pytest.raises(StreamingQueryException):
                job.catch_up(job.watch(str(landing_dir)))
        job.catch_up(job.watch(str(landing_dir)))

    return write_and_process


def make_file_delivery(file_id, content):
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "delivered_at": NOON,
        "content": content,
    }


def cancellation(offset_min):
    scheduled_ts = NOON + timedelta(minutes=offset_min)
    return make_flight(
        f"F{offset_min}", scheduled_dep_ts=scheduled_ts, status="CANCELLED"
    )


def test_bronze_ingests_files_exactly_once_on_batch_replay(spark, tmp_path, deliver):
    job = layers.BronzeStream(spark, str(tmp_path))
    original_csv = make_csv_text(report())
    updated_csv = make_csv_text(report(), report("F2"))
    deliver(job, make_file_delivery(1, original_csv))
    deliver(
        job,
        make_file_delivery(2, original_csv),
        make_file_delivery(3, updated_csv),
        make_file_delivery(4, ""),
        stop_at=job.lakehouse.bronze.table,
    )
    assert values(job.result(), "file_id", "outcome", "bronze_rows") == [
        (1, "loaded", 1),
        (2, "repeat", 0),
        (3, "loaded", 2),
        (4, "refused", 0),
    ]
    assert job.lakehouse.log.read().count() == 1


def test_correction_retracts_previous_contribution_to_gold(spark, tmp_path, deliver):
    job = layers.GoldDailyStream(spark, str(tmp_path))
    deliver(
        job, report("moved", dest="CCC"), report("deleted", origin=None, delay_min="9")
    )
    deliver(
        job,
        report("moved", delay_min="7"),
        report("deleted"),
        stop_at=job.lakehouse.daily.table,
    )
    assert values(job.lakehouse.silver.flights(), "flight_id", "reports") == [
        ("moved", 2)
    ]
    assert values(job.result(), "dest", "scheduled_flights", "avg_delay_min") == [
        ("BBB", 1, 7)
    ]


def test_provisional_alert_is_raised_then_withdrawn_as_more_reports_arrive(
    spark, tmp_path, deliver
):
    def make_report_for_day(day, flight_id, delay):
        scheduled_ts = NOON + timedelta(days=day)
        fields = {"scheduled_dep": str(scheduled_ts), "delivered_at": scheduled_ts}
        return report(flight_id, delay_min=str(delay), **fields)

    job = layers.ProvisionalAnomalyStream(spark, str(tmp_path))
    history = [make_report_for_day(day, f"F{day}", 20 * (day % 2)) for day in range(20)]
    deliver(job, *history, make_report_for_day(20, "first", 200))
    deliver(
        job,
        *(make_report_for_day(20, f"next {n}", 0) for n in range(9)),
        stop_at=job.events,
    )
    actual = values(
        job.result(), "batch_no", "flight_date", "event", "avg_delay_min", "provisional"
    )
    day = date(2025, 1, 21)
    assert actual == [(1, day, "raised", 200, True), (2, day, "withdrawn", 20, True)]


def test_final_active_alerts_match_anomalies_of_full_feed(spark, odd_data):
    active_alerts = set()
    events_df = streams.stream_provisional_anomalies(spark, odd_data).orderBy(
        "batch_no"
    )
    for event in events_df.collect():
        alert_key = (event.flight_date, event.origin, event.dest)
        assert (alert_key in active_alerts) == (event.event == "withdrawn")
        active_alerts ^= {alert_key}
    daily_rows = run_sql(odd_data, streams_sql.STREAM_GOLD_DAILY).to_pylist()
    expected_alerts = {
        tuple(row.values())[:3] for row in daily_rows if row["delay_anomaly_flag"]
    }
    assert active_alerts == expected_alerts != set()


def test_supplied_feed_raises_and_withdraws_an_alert_on_the_same_day(
    spark, supplied_data
):
    events_df = streams.stream_provisional_anomalies(spark, supplied_data)
    same_day_df = events_df.filter("provisional and flight_date = date(as_of)")
    assert (
        max(
            values(
                same_day_df.groupBy("flight_date", "origin", "dest").count(), "count"
            )
        )
        > 1
    )


def test_hourly_volume_quarantines_late_and_unscheduled_records(
    spark, tmp_path, deliver
):
    job = volume.HourlyVolumeStream(spark, str(tmp_path))
    lateness_cutoff = NOON + timedelta(hours=48)
    deliver(job, make_flight("first"), make_flight("far ahead", day=30, pax_count=None))
    deliver(
        job,
        make_flight("just in time", bronze_loaded_at=lateness_cutoff, delay_min=16),
        make_flight(
            "late", bronze_loaded_at=lateness_cutoff + timedelta(microseconds=1)
        ),
        make_flight("unscheduled", scheduled_dep_ts=None),
        stop_at=job.set_aside,
    )
    assert values(job.result(), *job.result().columns) == [
        (NOON, "AAA", "BBB", 2, 200, 1),
        (NOON + timedelta(days=30), "AAA", "BBB", 1, None, 0),
    ]
    assert values(job.set_aside.read(), "flight_id") == ["late", "unscheduled"]


def test_hourly_windows_close_once_by_load_time_without_data_loss(
    spark, tmp_path, deliver
):
    job = volume.ClosedHourStream(spark, str(tmp_path))
    deliver(job, make_flight("a week ahead", bronze_loaded_at=NOON - timedelta(days=7)))
    deliver(job, make_flight("first"), make_flight("far ahead", day=30))
    assert job.result().isEmpty()
    deliver(
        job,
        make_flight("just in time", bronze_loaded_at=NOON + timedelta(days=2)),
        make_flight("days later", day=4, bronze_loaded_at=NOON + timedelta(days=4)),
        stop_at=job.closed,
    )
    deliver(
        job,
        make_flight("after closing"),
        make_flight("unscheduled", scheduled_dep_ts=None),
    )
    assert job.result().collect() == [(NOON, "AAA", "BBB", 3, 300, 0)]
    assert values(job.open_hours(), "scheduled_flights") == [1, 1]
    assert values(job.set_aside.read(), "flight_id") == ["after closing", "unscheduled"]


def test_quality_monitor_counts_replayed_batch_once(spark, tmp_path, deliver):
    job = monitors.QualityMonitorStream(spark, str(tmp_path))
    deliver(job, report(), report(delivered_at=NOON + timedelta(days=99)))
    deliver(job, report(origin=" "), stop_at=job.days)
    actual = values(job.result(), "row_count", "origin_null_rate", "passed")
    assert actual == [(1, 0, True), (2, 0.5, False)]


def test_emits_one_alert_per_flight_with_earliest_report_time_and_max_delay(
    spark, tmp_path, deliver
):
    job = monitors.DelayAlertStream(spark, str(tmp_path))
    history = [make_flight(delay_min=delay) for delay in [0, 20] * 5 + [10]]
    job.learn_baselines(
        make_silver_df(
            spark, history + [make_flight(dest="RARE"), make_flight(dest="RARE")]
        )
    )
    later_ts = NOON + timedelta(hours=1)
    deliver(
        job,
        report(delay_min="90", bronze_loaded_at=later_ts),
        report("F2", delay_min="39"),
    )
    deliver(
        job,
        report(delay_min="40"),
        report(delay_min="999", dest="RARE"),
        stop_at=job.alerts,
    )
    assert job.result().collect() == [("F1", "AAA", "BBB", NOON, 90, 8.0)]


def test_late_arriving_record_merges_two_sessions(spark, tmp_path, deliver):
    job = monitors.DisruptionSessionStream(spark, str(tmp_path))
    deliver(
        job,
        cancellation(0),
        cancellation(120),
        cancellation(181),
        make_flight(delay_min=60),
    )
    assert values(job.result(), "flights") == [1, 1, 1]
    deliver(job, cancellation(60), cancellation(-1), stop_at=job.sessions)
    assert values(job.result(), "first_dep_ts", "last_dep_ts", "flights") == [
        (NOON - timedelta(minutes=1), NOON + timedelta(minutes=120), 4),
        (NOON + timedelta(minutes=181), NOON + timedelta(minutes=181), 1),
    ]
