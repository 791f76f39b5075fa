"""A flat, robustly pruned proximity graph over the unit vectors of one shard.

Construction follows Vamana (Subramanya et al., 2019), with batched inserts and searches. The metric
is cosine distance. A graph is stored as a matrix with one row of neighbour indices per point, where
unused slots are padded with the point's own index.
"""

import numpy as np

from tarmac.llm.arrays import parent_indices, run_offsets

# Prune a candidate edge if an already selected neighbour is closer to its target by this factor.
ALPHA = 1.2
POINTS_PER_STEP = 256
NO_CANDIDATE = np.iinfo(np.int64).max


def find_medoids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the medoid indices of up to ``n_clusters`` well-separated clusters.

    A search that starts only from the global medoid could get stuck in a dense cluster.
    """
    similarities = [points @ points.mean(axis=0)]
    while len(similarities) < n_clusters:
        similarities.append(points @ points[np.max(similarities, axis=0).argmin()])
    labels = np.argmax(similarities, axis=0)
    centroids = np.stack(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.unique((centroids @ points.T).argmax(axis=1))


def build(
    points: np.ndarray, entry_points: np.ndarray, degree: int, beam: int
) -> np.ndarray:
    """Build the graph in growing batches: search for candidates, prune, and add reverse edges."""
    graph = np.repeat(np.arange(len(points))[:, None], degree, axis=1)
    n_inserted = 0
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(
                n_inserted + min(max(n_inserted, degree), POINTS_PER_STEP), len(points)
            ),
        )
        candidates = greedy_search(
            points, graph, points[batch], np.tile(entry_points, (len(batch), 1)), beam
        )
        graph[batch] = robust_prune(
            points, batch, np.hstack([candidates, graph[batch]]), degree
        )
        targets, sources = _incoming(graph, batch, degree)
        graph[targets] = robust_prune(
            points, targets, np.hstack([graph[targets], sources]), degree
        )
        n_inserted += len(batch)
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping any occluded by a selected one."""
    vectors = points.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    distance = np.where(
        candidates == nodes[:, None], np.inf, _cosine_distances(vectors, points[nodes])
    )
    scaled_distances = ALPHA * np.maximum(1 - vectors @ vectors.mT, 0)
    occludes = (scaled_distances < distance[:, None]) | (
        candidates[:, :, None] == candidates[:, None]
    )
    neighbours = np.empty((len(nodes), degree), np.int64)
    for slot in range(degree):
        nearest = distance.argmin(axis=1)
        has_candidate = np.isfinite(distance[rows, nearest])
        neighbours[:, slot] = np.where(has_candidate, candidates[rows, nearest], nodes)
        distance[occludes[rows, nearest]] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    start_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's ``beam`` approximate nearest neighbours, found by beam search.

    Each step expands the nearest unexpanded candidate. Candidates are packed into single integers
    so that sorting ranks them: the distance, the point index, and a low bit set after expansion.
    """
    seen = np.zeros(len(queries) * len(points), np.int32)
    results = np.full((len(queries), beam), NO_CANDIDATE)
    active = np.arange(len(queries))
    best = results.copy()
    frontier = start_points
    while active.size:
        pairs = (frontier + len(points) * active[:, None]).ravel()
        unseen = np.flatnonzero(seen.take(pairs) == 0)
        pairs = pairs.take(unseen)
        seen[pairs] = unseen + 1
        unseen = unseen[seen.take(pairs) == unseen + 1]
        query_idx = active.take(unseen // frontier.shape[1])
        point_idx = frontier.take(unseen)
        cosine = np.einsum(
            "ij,ij->i", points.take(point_idx, axis=0), queries.take(query_idx, axis=0)
        )
        new_candidates = np.full(frontier.shape, NO_CANDIDATE)
        new_candidates.put(
            unseen,
            np.maximum(1 - cosine, 0).view(np.int32).astype(int) << 32 | point_idx << 1,
        )
        best = np.sort(np.hstack([best, new_candidates]))[:, :beam]
        nearest = (best & 1).argmin(axis=1)
        to_expand = best[np.arange(len(best)), nearest]
        best[np.arange(len(best)), nearest] |= 1
        if (converged := to_expand & 1 == 1).any():
            results[active[converged]] = best[converged]
            active = active[~converged]
            best = best[~converged]
            to_expand = to_expand[~converged]
        frontier = graph.take(to_expand % 2**32 >> 1, axis=0)
    return np.where(results == NO_CANDIDATE, start_points[:, :1], results % 2**32 >> 1)


def expand_range(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Return a per-query mask of all points reachable from ``seeds`` without leaving ``radius``."""
    in_range = np.zeros((len(queries), len(points)), bool)
    row_idx, col_idx = np.nonzero(_cosine_distances(points[seeds], queries) <= radius)
    in_range[row_idx, seeds[row_idx, col_idx]] = True
    frontier = in_range.copy()
    while (active := np.flatnonzero(frontier.any(axis=1))).size:
        sources = np.flatnonzero(frontier.any(axis=0))
        reached = (
            frontier[np.ix_(active, sources)].astype(np.float32) @ adjacency[sources]
            > 0
        )
        targets = np.flatnonzero(reached.any(axis=0))
        reached[:, targets] &= 1 - queries[active] @ points[targets].T <= radius
        frontier[active] = reached & ~in_range[active]
        in_range[active] |= reached
    return in_range


def _cosine_distances(vectors: np.ndarray, origins: np.ndarray) -> np.ndarray:
    return np.maximum(1 - (vectors @ origins[:, :, None])[:, :, 0], 0)


def _incoming(
    graph: np.ndarray, new_nodes: np.ndarray, max_sources: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the targets of edges from ``new_nodes``, and up to ``max_sources`` sources for each."""
    order = np.argsort(graph[new_nodes].T, axis=None, kind="stable")
    target = graph[new_nodes].T.ravel()[order]
    source = new_nodes[order % len(new_nodes)]
    offsets = run_offsets(target)
    row_idx = parent_indices(offsets)
    col_idx = np.arange(len(target)) - offsets[row_idx]
    sources = np.repeat(target[offsets[:-1], None], max_sources, axis=1)
    sources[row_idx[col_idx < max_sources], col_idx[col_idx < max_sources]] = source[
        col_idx < max_sources
    ]
    return target[offsets[:-1]], sources
