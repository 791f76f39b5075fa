"""Graph algorithms checked against brute-force reference results."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tarmac.operators import network
from tarmac.queries import airports
from tests.support import (
    NOON,
    make_flight,
    make_df,
    is_operated,
    make_silver_df,
    read_table_rows,
    values,
)


def assert_solves_page_rank(ranked_rows, flights):
    routes = [(row["origin"], row["dest"]) for row in flights if is_operated(row)]
    nodes = sorted({airport for route in routes for airport in route})
    assert [row.airport for row in sorted(ranked_rows)] == nodes
    if not nodes:
        return
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for origin, dest in routes:
        adjacency[nodes.index(dest), nodes.index(origin)] += 1
    weights = np.where(adjacency.any(axis=0), adjacency, 1)
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(num_nodes, 0.15 / num_nodes)
    )

    _, departures, arrivals, scores = zip(*sorted(ranked_rows))
    assert (departures, arrivals) == (
        tuple(adjacency.sum(axis=0)),
        tuple(adjacency.sum(axis=1)),
    )
    assert scores == pytest.approx(tuple(expected_scores), rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_hub_scores_solve_the_page_rank_equations(spark, any_data):
    ranked_rows = airports.airport_hub_rank(spark, any_data).collect()
    assert_solves_page_rank(ranked_rows, read_table_rows(any_data, "flight_history"))


def test_hub_scores_converge_on_cycles_chains_and_dangling_nodes(spark):
    routes = [
        *pairwise("ABCA"),
        *pairwise("DEFGHIJKLMNOPQRSTUVA"),
        ("X", "X"),
        ("Y", "Z"),
    ]
    flights = [make_flight(origin=origin, dest=dest) for origin, dest in routes]
    assert_solves_page_rank(
        network.hub_rank(make_silver_df(spark, flights)).collect(), flights
    )


def test_long_chain_of_delayed_routes_forms_one_disruption_cluster(spark):
    chain = [f"A{i:03}" for i in range(100)]
    random.Random(5).shuffle(chain)
    anomaly = {
        "flight_date": NOON.date(),
        "delay_z_score": 4.0,
        "delay_anomaly_flag": True,
    }
    routes = [*pairwise(chain), ("LOOP", "LOOP"), ("Y", "X"), ("X", "Y")]
    route_days = [
        anomaly | {"origin": origin, "dest": dest, "passenger_count": 2}
        for origin, dest in routes
    ]
    route_days.append(anomaly | {"origin": "X", "dest": "A000", "delay_z_score": -4.0})
    schema = (
        "flight_date date, origin string, dest string, passenger_count bigint, "
        "delay_z_score double, delay_anomaly_flag boolean"
    )
    clusters_df = network.find_disruption_clusters(make_df(spark, route_days, schema))
    expected = (
        [("A000", 99, 100, 198)] * 99 + [("LOOP", 1, 1, 2)] + [("X", 2, 2, 4)] * 2
    )
    assert values(clusters_df, *clusters_df.columns[3:]) == expected
