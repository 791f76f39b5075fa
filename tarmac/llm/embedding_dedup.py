"""Near-duplicate detection for embeddings, using range search on a robustly pruned graph.

Vectors are recursively clustered around sampled centres until each shard fits in one task, with
each vector assigned to the shards of its two nearest centres. A proximity graph is built per shard
(see ``graph``), and each vector's adjacency lists are merged across shards. Each vector then queries
its home shard and any shards with a nearby boundary, using a greedy search from the medoids followed
by range expansion. Candidates are verified in double precision. Finally, recall is estimated by
brute force on a sample, and the search is retried with a wider beam and margin if it is too low.

Each pair is counted in the home shard of only one of its vectors, so tasks emit link counts and
node-to-root edges instead of pairs. A dense cluster costs compute time but no quadratic shuffle.
Vectors are shuffled in their input precision, and only once to each task that needs them.
"""

import math
import warnings
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tarmac.llm import graph
from tarmac.llm.arrays import lengths_to_offsets, parent_indices, mix_bits
from tarmac.llm.columns import join_results
from tarmac.llm.components import connected_components, local_connected_components
from tarmac.llm.tasks import apply_to_group_slices, repartition_and_group
from tarmac.llm.vectors import Packing, all_below
from tarmac.operators.ordering import top_n_per_group
from tarmac.sources.scratch import Materializer, materialize, workspace

PLACED = (
    "shard",
    "node",
    "luck",
    "copies",
    "vector",
    "home",
    "member",
    "asks",
    "before",
)
LINKS = "node long, root long, n_links long"
BY_LUCK = [("luck", "ascending"), ("node", "ascending")]
OVERLAP, MAX_CENTRES, MEDOIDS = 2, 1000, 8
# Pre-sample about this many members per centre, so a single task only has to rank the sample.
OVERSAMPLING = 16
ROWS_PER_SLICE = 4096
# A child shard that retains more than this fraction of its parent's members is next split randomly.
MAX_SHARE = 0.6
ATTEMPTS = 3
# Well above the float32 rounding error of a cosine, and well below any useful search radius.
TOLERANCE = 1e-5


class SearchParams(NamedTuple):
    """Tuning parameters for shard size, graph degree and search width.

    A vector also queries any shard whose boundary is within ``margin`` standard deviations of the
    offset that a neighbour at the similarity threshold would have in that direction.
    """

    shard_members: int = 1024
    degree: int = 16
    beam: int = 24
    margin: float = 3.0


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    identifier: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    effort: SearchParams = SearchParams(),
    recall_sample_size: int = 1000,
    min_recall: float = 0.95,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``recall``.

    Two rows are linked if they have the same label and dimension and their cosine similarity is at
    least ``threshold``. There are no false positives, but links may be missed: ``recall`` is the
    mean fraction of true links found per vector, over a sample of up to ``recall_sample_size``
    vectors. A warning is issued if it is still below ``min_recall`` after all attempts.

    A row has no links if its label or vector is null, or its vector is empty, all zeros, or contains
    a null or non-finite value. Identical vectors and duplicate rows are always linked. A null id is
    never used as the id of a component that has a non-null one. All rows are kept, and existing
    columns with the three output names are overwritten. Empty input produces empty output.
    """
    vector_col = col(vector)
    is_valid = (
        col(label).isNotNull()
        & all_below(vector_col)
        & exists(vector_col, lambda x: x != 0)
    )
    valid_df = (
        vectors.filter(is_valid)
        .select(label, vector, identifier)
        .toDF("label", "vector", "id")
    )
    packing = Packing.of(valid_df.schema["vector"].dataType)
    distinct_vectors = valid_df.groupBy("label", "vector").agg(
        count("*").alias("copies"), F.min("id").alias("least")
    )
    nodes = distinct_vectors.withColumns(
        {
            "key": _key("label", "vector"),
            "node": monotonically_increasing_id(),
            "luck": xxhash64("label", "vector"),
            "shard": to_json(struct("label", size("vector").alias("length"))),
            "vector": packing.packed("vector"),
        }
    )
    with workspace(vectors.sparkSession, "embeddings") as store:
        nodes = store(nodes)
        for _ in range(ATTEMPTS):
            links = store(_find_links(nodes, packing, threshold, effort, store))
            counts = store(
                links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
            )
            recall = _estimate_recall(
                nodes, packing, counts, threshold, recall_sample_size
            )
            if recall >= min_recall:
                break
            effort = effort._replace(beam=3 * effort.beam, margin=2 * effort.margin + 1)
        else:
            warnings.warn(
                f"The audit found a recall of only {recall:.3f}", stacklevel=2
            )
        roots = connected_components(links.select("node", "root"), store)
        with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        component_ids = store(
            with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
        )
        n_links = (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links")
        clusters = with_roots.join(counts, "node", "left").join(component_ids, "root")
        clusters = materialize(
            clusters.select("key", n_links, "component_id").filter("n_links > 0"),
            "embeddings",
        )

    def build_output_columns(_, result: Column) -> dict[str, Column]:
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": coalesce(result["component_id"], col(identifier)),
            "recall": lit(recall),
        }

    return join_results(
        vectors,
        {"key": when(is_valid, _key(label, vector))},
        clusters,
        build_output_columns,
    )


def _key(label: str, vector: str) -> Column:
    """Hash the label and vector into a 128-bit key, which is much cheaper to join on."""
    return array(*(xxhash64(lit(seed), label, vector) for seed in range(2)))


def _find_links(
    nodes: DataFrame,
    packing: Packing,
    threshold: float,
    effort: SearchParams,
    store: Materializer,
) -> DataFrame:
    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by(BY_LUCK)
        node_ids = members["node"].to_numpy()
        points = packing.units(members["vector"]).astype(np.float32)
        neighbours = graph.build(
            points, graph.find_medoids(points, MEDOIDS), effort.degree, effort.beam
        )
        offsets = np.arange(len(node_ids) + 1) * effort.degree
        return pa.table(
            {
                "node": node_ids,
                "to": pa.ListArray.from_arrays(offsets, node_ids[neighbours].ravel()),
            }
        )

    def search_slice(external_queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_rows, members = _assemble_shard_slice(external_queries, shard)
        if not len(query_rows):
            return pa.table({})
        return _search_shard(query_rows, members, packing, threshold, effort.beam)

    assignments, n_shards = _assign_shards(nodes, packing, threshold, effort, store)
    members = assignments.filter("member")
    by_shard = repartition_and_group(
        members.select("shard", "node", "luck", "vector"), n_shards, "shard"
    )
    shard_neighbours = by_shard.applyInArrow(
        build_shard_graph, "node long, to array<long>"
    )
    merged_neighbours = shard_neighbours.groupBy("node").agg(
        array_distinct(flatten(collect_list("to"))).alias("to")
    )
    # Pass adjacency lists as separate rows; joining them to the members would shuffle the vectors.
    adjacency = members.select("shard", "slices", "node").join(
        store(merged_neighbours), "node"
    )
    shared_rows = members.unionByName(adjacency, allowMissingColumns=True)
    external_queries = assignments.filter("asks and not member")
    return apply_to_group_slices(
        external_queries, shared_rows, "shard", search_slice, LINKS, n_shards
    )


def _assemble_shard_slice(
    external_queries: pa.Table, shard: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return the query rows for one shard slice, and all members with their adjacency lists.

    Members are replicated to every slice, so each slice runs its share of the member queries in
    addition to its external (non-member) queries.
    """
    is_adjacency_row = pc.is_valid(shard["to"])
    members = shard.filter(pc.invert(is_adjacency_row)).sort_by(BY_LUCK)
    adjacency = shard.filter(is_adjacency_row)
    neighbours = adjacency["to"].take(pc.index_in(members["node"], adjacency["node"]))
    assigned_slice = np.arange(len(members)) % members["slices"].to_numpy()
    is_slice_query = members["asks"].to_numpy() & (
        assigned_slice == members["slice"].to_numpy()
    )
    query_tables = [
        rows.select(PLACED)
        for rows in (members.filter(is_slice_query), external_queries)
    ]
    return (
        pa.concat_tables(query_tables, promote_options="default"),
        members.drop_columns("to").append_column("to", neighbours),
    )


def _assign_shards(
    nodes: DataFrame,
    packing: Packing,
    threshold: float,
    effort: SearchParams,
    store: Materializer,
) -> tuple[DataFrame, int]:
    """Return the shard assignments and the number of shards.

    A vector has one row for each shard that indexes it (``member``) or that it queries (``asks``).
    """

    def split_slice(rows: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        return _split_shard(
            rows, centres.sort_by("position"), packing, threshold, effort.margin
        )

    roles = dict.fromkeys(("home", "member", "asks"), lit(True))
    pending = nodes.withColumns({**roles, "before": lit(math.inf)}).select(*PLACED)
    ready_dfs, n_shards = [], 0
    while True:
        sizes = pending.groupBy("shard").agg(
            count_if("member").alias("members"),
            ceil(count("*") / ROWS_PER_SLICE).alias("slices"),
            bool_or("home").alias("is_home"),
        )
        sizes = store(sizes.filter("is_home"))
        with_sizes = pending.join(sizes, "shard")
        fits_task = col("members") <= 2 * effort.shard_members
        ready_dfs.append(with_sizes.filter(fits_task).select(*PLACED, "slices"))
        n_ready, n_oversized_slices = sizes.agg(
            count_if(fits_task), F.sum(when(~fits_task, col("slices")))
        ).first()
        n_shards += n_ready
        if not n_oversized_slices:
            return reduce(DataFrame.unionByName, ready_dfs), n_shards
        oversized = with_sizes.filter(~fits_task).withColumn(
            "draw", xxhash64("luck", "shard")
        )
        centres = _sample_centres(oversized.filter("member"), effort.shard_members)
        pending = store(
            apply_to_group_slices(
                oversized,
                centres,
                "shard",
                split_slice,
                pending.schema,
                n_oversized_slices,
            )
        )


def _sample_centres(members: DataFrame, shard_members: int) -> DataFrame:
    """Sample centres from each shard's members, one per child shard needed."""
    n_centres = least(ceil(col("members") * OVERLAP / shard_members), lit(MAX_CENTRES))
    candidates = members.filter(pmod("draw", "members") < OVERSAMPLING * n_centres)
    ranked = top_n_per_group(candidates, ["shard"], [col("draw")], MAX_CENTRES)
    return ranked.filter(col("position") <= n_centres)


def _split_shard(
    rows: pa.Table, centres: pa.Table, packing: Packing, threshold: float, margin: float
) -> pa.Table:
    """Assign a shard's rows to its child shards.

    If two vectors have different home shards, the one in the higher-numbered shard queries the lower.
    """
    points, centroids = packing.units(rows["vector"]), packing.units(centres["vector"])
    # Compare centres by their direction from their common mean. Otherwise the innermost centre of
    # a dense cluster would be assigned all of its points.
    points, centroids = points - centroids.mean(axis=0), centroids - centroids.mean(
        axis=0
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + np.finfo(float).tiny
    n_members = float(rows["members"][0].as_py())
    if n_members > MAX_SHARE * rows["before"][0].as_py():
        centroids[:] = 0
    jitter_seeds = (rows["draw"].to_numpy()[:, None] + np.arange(len(centroids))).view(
        np.uint64
    )
    # Add a tiny jitter to break ties for vectors that the centres can't separate.
    similarity = points @ centroids.T + mix_bits(jitter_seeds) * 2.0**-104
    ranking = np.argsort(-similarity, axis=1)
    nearest, child_idx = ranking[:, :1], np.arange(len(centroids))
    gram = centroids @ centroids.T
    squared_distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
    centre_distances = np.sqrt(np.maximum(squared_distances, 0))[nearest[:, 0]]
    probe_radius = np.sqrt(2 - 2 * threshold) * min(
        1, margin / np.sqrt(points.shape[1])
    )
    near_boundary = (
        similarity.max(axis=1, keepdims=True) - similarity
        <= probe_radius * centre_distances + TOLERANCE
    )

    is_home, is_member, is_query = (
        rows[name].to_numpy()[:, None] for name in ("home", "member", "asks")
    )
    roles = {
        "home": is_home & (child_idx == nearest),
        "member": is_member & (ranking[:, :OVERLAP, None] == child_idx).any(axis=1),
        "asks": is_query & near_boundary & (~is_home | (child_idx <= nearest)),
    }
    row_idx, child_idx = np.nonzero(roles["member"] | roles["asks"])
    child_names = pa.array(f"{rows['shard'][0]}/{i}" for i in range(len(centroids)))
    assignments = {
        "shard": child_names.take(child_idx),
        **{name: mask[row_idx, child_idx] for name, mask in roles.items()},
    }
    passthrough = {name: rows[name].take(row_idx) for name in PLACED}
    return pa.table(
        passthrough | assignments | {"before": np.full(len(row_idx), n_members)}
    )


def _search_shard(
    query_rows: pa.Table,
    members: pa.Table,
    packing: Packing,
    threshold: float,
    beam: int,
) -> pa.Table:
    """Link query vectors to the members that have this shard as their home.

    If it is the home shard of both vectors, only one of them counts the pair.
    """
    exact_points = packing.units(members["vector"])
    exact_queries = packing.units(query_rows["vector"])
    points = exact_points.astype(np.float32)
    queries = exact_queries.astype(np.float32)
    neighbours = _build_local_graph(members)
    entry_points = graph.find_medoids(points, MEDOIDS)
    adjacency = np.zeros((len(points), len(points)), np.float32)
    point_idx = np.arange(len(points))[:, None]
    adjacency[point_idx, neighbours] = adjacency[neighbours, point_idx] = 1
    self_idx = (
        pc.index_in(query_rows["node"], members["node"])
        .fill_null(entry_points[0])
        .to_numpy()
    )
    start_points = np.column_stack([self_idx, np.tile(entry_points, (len(queries), 1))])
    index_limit = np.where(query_rows["home"].to_numpy(), self_idx, len(points))

    combined = pa.concat_tables(
        table.select(["node", "copies"]) for table in (members, query_rows)
    )
    node_ids = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    n_links = np.zeros(len(node_ids), np.int64)
    edges = []
    for offset in range(0, len(queries), graph.POINTS_PER_STEP):
        batch = slice(offset, offset + graph.POINTS_PER_STEP)
        nearest = graph.greedy_search(
            points, neighbours, queries[batch], start_points[batch], beam
        )
        # Double the radius so the search can traverse near misses to reach matches beyond them.
        candidates = graph.expand_range(
            points, adjacency, queries[batch], nearest, 2 * (1 - threshold) + TOLERANCE
        )
        candidates &= members["home"].to_numpy() & (
            point_idx.T < index_limit[batch, None]
        )
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        verified = exact_queries[offset + rows] @ exact_points[columns].T >= threshold
        row_idx, col_idx = np.nonzero(candidates[np.ix_(rows, columns)] & verified)
        left = len(points) + offset + rows[row_idx]
        right = columns[col_idx]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        edges.append(local_connected_components(left, right))
    linked, roots = local_connected_components(*np.concatenate(edges, axis=1))
    return pa.table(
        {"node": node_ids[linked], "root": node_ids[roots], "n_links": n_links[linked]}
    )


def _build_local_graph(members: pa.Table) -> np.ndarray:
    """Map the merged adjacency lists to shard-local indices, dropping cross-shard edges."""
    offsets = lengths_to_offsets(pc.list_value_length(members["to"]))
    source = parent_indices(offsets)
    target = pc.coalesce(
        pc.index_in(pc.list_flatten(members["to"]), members["node"]), source
    )
    neighbours = np.repeat(
        np.arange(len(members))[:, None], np.diff(offsets).max(), axis=1
    )
    neighbours[source, np.arange(len(source)) - offsets[source]] = target.to_numpy()
    return neighbours


def _estimate_recall(
    nodes: DataFrame,
    packing: Packing,
    counts: DataFrame,
    threshold: float,
    sample_size: int,
) -> float:
    """Estimate recall by brute force on a bounded sample. Return 1 if the sample has no links."""
    vectors = nodes.select("shard", "node", "copies", "vector", "luck")
    candidates = vectors.filter(pmod("luck", nodes.count() + 1) <= 2 * sample_size)
    sample = candidates.orderBy("luck").limit(sample_size).toArrow()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_SLICE):
                rows = batch.slice(offset, ROWS_PER_SLICE)
                yield from _count_exact_links(sample, rows, packing, threshold)

    exact_counts = (
        vectors.mapInArrow(count_links, "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    node_recall = coalesce("to_others", lit(0)) / col("n")
    return (
        exact_counts.join(counts, "node", "left")
        .agg(coalesce(avg(node_recall), lit(1.0)))
        .first()[0]
    )


def _count_exact_links(
    sample: pa.Table, rows: pa.RecordBatch, packing: Packing, threshold: float
) -> Iterator[pa.RecordBatch]:
    for shard in pc.unique(
        rows["shard"].filter(pc.is_in(rows["shard"], sample["shard"]))
    ):
        queries, candidates = (
            table.filter(pc.equal(table["shard"], shard)) for table in (sample, rows)
        )
        node_ids = queries["node"].to_numpy()
        is_linked = (
            packing.units(queries["vector"]) @ packing.units(candidates["vector"]).T
            >= threshold
        )
        is_linked &= node_ids[:, None] != candidates["node"].to_numpy()
        n_links = is_linked @ candidates["copies"].to_numpy()
        yield pa.record_batch({"node": node_ids, "n": n_links}).filter(n_links > 0)
