"""Connected components over a distributed edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from tarmac.llm.tasks import in_buckets
from tarmac.sources.scratch import Materializer


def connected_components(
    df: DataFrame, materializer: Materializer, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``df`` is an edge list with two integer columns. Each task reduces its edges to star graphs,
    then pointer jumping redirects every edge to its root's root, until only disjoint stars remain.
    Edges are never grouped by root, so a component of any size stays distributed.
    """
    endpoints = greatest(*df.columns).alias("node"), least(*df.columns).alias("root")
    links = materializer(df.select(*endpoints).filter("node != root").distinct())
    num_edges = links.count()
    bucket_key = struct("node", "root")
    while True:
        buckets = in_buckets(links, bucket_key, num_edges, edges_per_task)
        stars_df = buckets.applyInArrow(_to_star_edges, "node long, root long")
        if num_edges <= edges_per_task:
            return materializer(stars_df)
        stars_df = materializer(stars_df.distinct())
        min_roots_df = materializer(
            stars_df.groupBy("node").agg(
                F.min("root").alias("ahead"), count("*").alias("n")
            )
        )
        links = materializer(
            stars_df.join(
                min_roots_df.select(col("node").alias("root"), "ahead"), "root", "left"
            )
        )
        if (
            min_roots_df.filter("n > 1").isEmpty()
            and links.filter("ahead is not null").isEmpty()
        ):
            return stars_df
        links = links.select("node", coalesce("ahead", "root").alias("root"))
        bucket_key = col("node")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, roots = local_connected_components(
        links["node"].to_numpy(), links["root"].to_numpy()
    )
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
