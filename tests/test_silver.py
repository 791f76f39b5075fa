"""Silver layer: casting raw reports and deduplicating to one record per flight."""

from datetime import datetime, timedelta

import pytest

from tarmac.functions.clock import timestamp_ntz_literal
from tarmac.operators import audits, silver
from tarmac.schemas import TYPED_COLUMNS
from tarmac.sources.datasets import read_bronze
from tests.support import NOON, assert_same_rows, make_bronze_df, report, values

# Synthetic malformed and edge-case inputs, mapped to their expected parsed values.
INTEGER_PARSING_CASES = {
    "12.7": 12,
    "-12.7": -12,
    "+005": 5,
    " 7 ": 7,
    "7.": 7,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        ["2147483648", "1e1", "12,5", ".5", "１２", "\t7", "7\n", "n/a", "", None]
    ),
}
TIMESTAMP_PARSING_CASES = {
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-02-30 10:00:00": None,
    "2025-03-01 24:00:00": None,
    " 2025-03-01 10:00:00": None,
    "2025-03-01T10:00:00": None,
    "2025-03-01 10:00:00.5": None,
    "2025-03-01": None,
}


def make_typed_df(spark, reports):
    return silver.clean_and_cast(make_bronze_df(spark, reports))


def deduplicate_to_silver(reports_df):
    return silver.silver_rows(silver.deduplicate_flights(reports_df))


@pytest.mark.parametrize(
    "field, column, expected",
    [
        ("flight_id", "flight_id", {" f1 ": "f1", "  ": "", "": None, "\tF1": "\tF1"}),
        ("origin", "origin", {" éa ": "ÉA", "  ": "", "": None, "\u00a0a": "\u00a0A"}),
        ("scheduled_dep", "scheduled_dep_ts", TIMESTAMP_PARSING_CASES),
        ("pax_count", "pax_count", INTEGER_PARSING_CASES),
        (
            "delay_min",
            "delay_min",
            {text: number or 0 for text, number in INTEGER_PARSING_CASES.items()},
        ),
    ],
)
def test_cleans_fields_without_raising_on_malformed_input(
    spark, field, column, expected
):
    rows = make_typed_df(
        spark, [report(**{field: text}) for text in expected]
    ).collect()
    assert dict(zip(expected, (row[column] for row in rows))) == expected


def test_deduplication_prefers_latest_departure_then_max_delay_then_most_passengers(
    spark,
):
    reports = [
        report(
            "departure",
            actual_dep="2025-01-01 13:00:00",
            delay_min="1",
            source_file="best",
        ),
        report("departure", delay_min="99"),
        report("departure", actual_dep=None, delay_min="999"),
        report("delay", pax_count="999"),
        report("delay", delay_min="6", source_file="best"),
        report("passengers", pax_count=None, source_file="worst"),
        report(" passengers", pax_count="-1", source_file="best"),
    ]
    assert (
        values(deduplicate_to_silver(make_typed_df(spark, reports)), "source_file")
        == ["best"] * 3
    )


def test_drops_flight_when_top_ranked_record_has_no_origin(spark):
    reports = [
        report("F1"),
        report("F1", origin=" ", delay_min="6"),
        report("f1"),
        report(" "),
    ]
    assert values(
        deduplicate_to_silver(make_typed_df(spark, reports)), "flight_id"
    ) == ["f1"]


def test_delay_bucket_boundaries(spark):
    reports = [report(delay, delay_min=delay) for delay in "-1 0 15 16 60 61".split()]
    reports.append(report("C", delay_min="99", status=" cancelled"))
    actual = values(
        deduplicate_to_silver(make_typed_df(spark, reports)),
        "delay_min",
        "delay_flag",
        "delay_bucket",
    )
    assert actual == [
        (-1, False, "Early"),
        (0, False, "On time (<=15m)"),
        (15, False, "On time (<=15m)"),
        (16, True, "Delayed (16-60m)"),
        (60, True, "Delayed (16-60m)"),
        (61, True, "Delayed (60m+)"),
        (99, True, "Cancelled"),
    ]


def test_silver_is_unaffected_by_row_order_or_duplicates(spark, odd_data):
    reports_df = silver.clean_and_cast(read_bronze(spark, odd_data))
    assert_same_rows(
        deduplicate_to_silver(reports_df.union(reports_df).repartition(7)),
        deduplicate_to_silver(reports_df),
    )


def test_valid_and_rejected_rows_reconcile_with_input(spark, odd_data):
    reports_df = silver.clean_and_cast(read_bronze(spark, odd_data))
    valid_df = deduplicate_to_silver(reports_df)
    rejected_df = audits.rejected_rows(reports_df)
    combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    assert_same_rows(combined_df, reports_df.select(*TYPED_COLUMNS))


def test_silver_can_be_read_as_of_any_load(spark):
    changes = [
        {},
        {"delay_min": "1"},
        {"delay_min": "9"},
        {"delay_min": "20", "dest": None},
    ]
    load_times = [NOON + timedelta(hours=hour) for hour in range(len(changes))]
    reports = [
        report(bronze_loaded_at=ts, **fields) for ts, fields in zip(load_times, changes)
    ]
    versions_df = silver.build_flight_versions(make_typed_df(spark, reports))
    actual = [
        values(
            silver.get_flights_as_of(versions_df, timestamp_ntz_literal(ts)),
            "delay_min",
        )
        for ts in load_times
    ]
    assert actual == [[5], [5], [9], []]
