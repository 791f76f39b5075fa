"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tarmac.operators.estimates import busiest_routes, sampled_punctuality
from tarmac.queries import estimates
from tarmac.sources.datasets import read_flights
from tests.support import assert_same_rows, is_operated, read_table_rows


def get_operated_flight_delays(data_dir, *group_keys):
    delays = defaultdict(list)
    for row in filter(is_operated, read_table_rows(data_dir, "flight_history")):
        delays[tuple(row[key] for key in group_keys)].append(row["delay_min"])
    return delays


def trim_spaces(text):
    return (text or "").strip(" ")


def test_approx_percentiles_are_observed_delays_within_rank_error(spark, any_data):
    delays = get_operated_flight_delays(any_data, "origin", "dest")
    actual = estimates.approx_route_delay_percentiles(spark, any_data).collect()
    assert sorted(row[:2] for row in actual) == sorted(delays)
    for origin, dest, count, *percentiles in actual:
        sorted_delays = sorted(delays[origin, dest])
        assert count == len(sorted_delays)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            assert (
                value
                in sorted_delays[
                    min_rank - 1 : math.ceil((quantile + 0.01) * count) + 1
                ]
            )


def test_daily_and_cumulative_distinct_flight_counts_are_within_tolerance(
    spark, any_data
):
    ids_by_date = defaultdict(list)
    for row in read_table_rows(any_data, "flight_feed"):
        ids_by_date[row["delivered_at"].date()].append(trim_spaces(row["flight_id"]))
    actual = sorted(estimates.approx_distinct_flights(spark, any_data).collect())
    assert [row.delivery_date for row in actual] == sorted(ids_by_date)
    cumulative_ids = []
    for day, rows, cumulative_rows, flights, cumulative_flights in actual:
        cumulative_ids += ids_by_date[day]
        assert (rows, cumulative_rows) == (len(ids_by_date[day]), len(cumulative_ids))
        assert flights == pytest.approx(
            len(set(ids_by_date[day]) - {""}), rel=0.05, abs=2
        )
        assert cumulative_flights == pytest.approx(
            len(set(cumulative_ids) - {""}), rel=0.05, abs=2
        )


def test_busiest_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, any_data
):
    rows = read_table_rows(any_data, "flight_feed")
    routes = (
        (trim_spaces(row["origin"]).upper(), trim_spaces(row["dest"]).upper())
        for row in rows
    )
    counts = Counter(filter(all, routes))
    total = counts.total()
    actual = {
        row[:2]: row
        for row in estimates.approx_busiest_routes(spark, any_data).collect()
    }
    assert actual.keys() >= {
        route for route, count in counts.items() if count >= 0.01 * total
    }
    for route, row in actual.items():
        assert counts[route] >= 0.005 * total
        assert row.total_reports == total
        assert abs(row.approx_reports - counts[route]) <= max(0.0025 * total, 1)


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    dest = when(col("id") % 100 == 0, 'a "hub", too').otherwise(
        col("id").cast("string")
    )
    routes_df = spark.range(50_000).select(
        lit("AAA").alias("origin"), dest.alias("dest")
    )
    [top_route] = busiest_routes(routes_df, shards=1).collect()
    assert top_route[:2] == ("AAA", 'a "hub", too')
    assert top_route.approx_reports == pytest.approx(500, abs=125)


def test_sample_covers_ten_percent_of_each_origin_and_preserves_on_time_rate(
    spark, any_data
):
    delays = get_operated_flight_delays(any_data, "origin")
    actual = {
        row[:1]: row for row in estimates.sampled_kpi_preview(spark, any_data).collect()
    }
    assert actual.keys() >= {
        origin for origin, flights in delays.items() if len(flights) >= 300
    }
    for origin, (_, sample_size, estimated_count, on_time_rate) in actual.items():
        count = len(delays[origin])
        exact_rate = sum(delay <= 15 for delay in delays[origin]) / count
        assert estimated_count == 10 * sample_size
        assert abs(sample_size - count / 10) <= 2 * math.sqrt(count) + 3
        assert abs(on_time_rate - exact_rate) <= 3 / math.sqrt(sample_size)


def test_sample_does_not_depend_on_partitioning(spark, odd_data):
    df = read_flights(spark, odd_data)
    assert_same_rows(sampled_punctuality(df.repartition(5)), sampled_punctuality(df))
