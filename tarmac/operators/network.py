"""Graph algorithms on the route network: PageRank hub scores and connected disruption clusters.

Both algorithms iterate over routes rather than flights. Their state is materialized to scratch
space between passes, which truncates lineage and limits recomputation after executor loss to one
pass.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tarmac.functions.flights import is_operated
from tarmac.functions.stats import safe_divide, total
from tarmac.operators import alerts, gold
from tarmac.schemas import ROUTE_KEY, ROUTE_DAY_KEY
from tarmac.sources.scratch import Materializer, materialize, workspace

DAMPING = 0.85
# Extrapolation can amplify the error by up to (2 d^2) / (1 - d^2) = 5.2x. The preceding steps
# reduce it by at least 8x, so every pass is guaranteed to reduce the error.
STEPS_PER_PASS = 15


def hub_rank(flights_df: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compute each airport's PageRank over operated flights, within a relative ``tolerance``.

    Solves ``x = 1 + DAMPING * P x`` and normalizes ``x`` to sum to 1, which is equivalent to
    redistributing the scores of dangling nodes (airports without departures) to all airports. If a
    step changes no ``x`` by more than ``e``, the relative error of every ``x`` is at most ``e``;
    normalization can double that.
    """
    with workspace(flights_df.sparkSession, "hub-rank") as checkpoint:
        return materialize(
            _hub_scores(
                checkpoint(_build_weighted_edges(flights_df)), tolerance, checkpoint
            ),
            "hub-scores",
        )


def _hub_scores(
    edges_df: DataFrame, tolerance: float, checkpoint: Materializer
) -> DataFrame:
    is_self_loop = col("origin") == col("dest")
    scores_df = edges_df.filter(is_self_loop).select("origin", lit(1.0).alias("score"))
    while True:
        observation = Observation()
        updated_df = _run_power_iterations(scores_df, edges_df).observe(
            observation,
            coalesce(F.max(F.abs(col("score") - col("kept"))), lit(0.0)).alias(
                "change"
            ),
            total("score").alias("total"),
        )
        scores_df = checkpoint(updated_df.drop("kept"))
        if observation.get["change"] <= tolerance / (2 + tolerance):
            break

    traffic_df = edges_df.groupBy(col("dest").alias("airport")).agg(
        F.max(when(is_self_loop, col("departures"))).alias("departures"),
        F.sum("flights").alias("arrivals"),
    )
    hub_score = safe_divide("score", lit(observation.get["total"])).alias("hub_score")
    return traffic_df.join(
        scores_df.select(col("origin").alias("airport"), hub_score), "airport"
    )


def find_disruption_clusters(daily_df: DataFrame) -> DataFrame:
    """Group each date's anomalously delayed routes into clusters connected by shared airports.

    A cluster is identified by its lexicographically smallest airport code.
    """
    delayed_df = gold.drop_undated(alerts.filter_anomalies(daily_df)).filter(
        col("delay_z_score") > 0
    )
    routes_df = materialize(
        delayed_df.select(*ROUTE_DAY_KEY, "passenger_count"), "late-routes"
    )
    components_df = _connected_components(routes_df)

    cluster_keys = ["flight_date", "cluster_airport"]
    origin_components_df = components_df.withColumnsRenamed({"airport": "origin"})
    labeled_df = routes_df.join(
        origin_components_df, ["flight_date", "origin"], "left"
    ).withColumn("cluster_airport", coalesce("leader", "origin"))
    sizes_df = labeled_df.groupBy(*cluster_keys).agg(
        count("*").alias("cluster_routes"),
        total("passenger_count").alias("cluster_passengers"),
    )
    non_root_counts_df = components_df.groupBy(
        "flight_date", col("leader").alias("cluster_airport")
    ).count()
    return labeled_df.join(
        sizes_df.join(non_root_counts_df, cluster_keys, "left"), cluster_keys
    ).select(
        *ROUTE_DAY_KEY,
        "cluster_airport",
        "cluster_routes",
        (coalesce("count", lit(0)) + 1).alias("cluster_airports"),
        "cluster_passengers",
    )


def _build_weighted_edges(flights_df: DataFrame) -> DataFrame:
    """Build one edge per route, weighted by its share of the origin's departures.

    Every airport also gets a self-loop, with zero weight unless such a route actually exists. This
    keeps airports without arrivals in the iteration and carries their previous score forward.
    """
    routes_df = flights_df.filter(is_operated()).groupBy(*ROUTE_KEY).count()
    with_self_loops_df = routes_df.selectExpr(
        "stack(3, origin, dest, count, origin, origin, 0L, dest, dest, 0L) AS (origin, dest, count)"
    )
    edges_df = with_self_loops_df.groupBy(*ROUTE_KEY).agg(
        F.sum("count").alias("flights")
    )
    departures = F.sum("flights").over(Window.partitionBy("origin"))
    return edges_df.withColumns(
        {
            "departures": departures,
            "share": safe_divide("flights", departures, empty=0.0),
        }
    )


def _run_power_iterations(scores_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Run one pass of power iteration. The ``kept`` column holds each score before the final step.

    The slowest-decaying error terms shrink by exactly ``DAMPING`` squared every two steps, so
    extrapolation can remove them (Haveliwala et al., 2003), roughly halving the number of steps.
    """
    weights_df = edges_df.select(*ROUTE_KEY, "share")
    new_score = (1 + DAMPING * F.sum(col("score") * col("share"))).alias("score")
    previous_score = F.max(when(col("origin") == col("dest"), col("kept"))).alias(
        "kept"
    )

    def iterate(state_df: DataFrame, steps: int) -> DataFrame:
        state_df = state_df.withColumn("kept", col("score"))
        for _ in range(steps):
            updated_df = (
                state_df.join(weights_df, "origin")
                .groupBy("dest")
                .agg(new_score, previous_score)
            )
            state_df = updated_df.withColumnRenamed("dest", "origin")
        return state_df

    decay = DAMPING**2
    extrapolated_score = (col("score") - decay * col("kept")) / (1 - decay)
    return iterate(
        iterate(iterate(scores_df, STEPS_PER_PASS - 2), 2).withColumn(
            "score", extrapolated_score
        ),
        1,
    )


def _connected_components(routes_df: DataFrame) -> DataFrame:
    """Map each non-root ``airport`` to its component's smallest code (``leader``), per date.

    Alternates the large-star and small-star operations of Kiveris et al. (2014). They never
    increase the edge count, and converge in far fewer passes than the length of a chain of routes.
    """
    edges_df = routes_df.filter(col("origin") != col("dest")).select(
        "flight_date",
        greatest(*ROUTE_KEY).alias("airport"),
        least(*ROUTE_KEY).alias("leader"),
    )
    with workspace(routes_df.sparkSession, "stars") as checkpoint:
        while True:
            observation = Observation()
            updated_df = _small_star(_large_star(edges_df)).observe(
                observation, count_if("moved").alias("moved")
            )
            edges_df = checkpoint(updated_df.drop("moved"))
            if observation.get["moved"] == 0:
                return materialize(edges_df, "components")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each airport's larger neighbours to the minimum of itself and all its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "flight_date",
        "stack(2, airport, leader, leader, airport) AS (centre, neighbour)",
    )
    min_airport = least(
        "centre", F.min("neighbour").over(Window.partitionBy("flight_date", "centre"))
    )
    larger_neighbours_df = bidirectional_df.withColumn("leader", min_airport).filter(
        col("neighbour") > col("centre")
    )
    is_reassigned = col("leader") != col("centre")
    return larger_neighbours_df.select(
        "flight_date",
        col("neighbour").alias("airport"),
        "leader",
        is_reassigned.alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each airport and its smaller neighbours to the minimum among them."""
    min_airport = F.min("leader").over(Window.partitionBy("flight_date", "airport"))
    is_unchanged = col("leader") == min_airport
    updated_df = edges_df.select(
        "flight_date",
        when(is_unchanged, col("airport")).otherwise(col("leader")).alias("airport"),
        min_airport.alias("leader"),
        (col("moved") | ~is_unchanged).alias("moved"),
    )
    return updated_df.groupBy("flight_date", "airport", "leader").agg(
        F.max("moved").alias("moved")
    )
