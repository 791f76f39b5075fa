"""Task-local metric partitioning for the Jaccard join: pivots, Voronoi cells and boundary windows.

Jaccard distance is a metric. If two sets within the join radius fall in different pivots' cells,
then by the triangle inequality each is at most two radii farther from the other's pivot than from
its own. A region is therefore partitioned into cells, plus one window per pair of cells containing
only the sets that close to their boundary. Each pair is compared in exactly one partition.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarmac.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    mix_bits,
    unpack_binary,
)
from tarmac.llm.components import local_connected_components

MEMBERS = "node long, copies long, size long, apart long, shingles binary"
LINKS = "node long, root long, n_links long"

PIVOT_SAMPLE = 16
# Most texts share no shingles with any pivot and would be replicated to every window, so cells are
# limited to this radius and all remaining sets go into a single outer cell.
CELL_RADIUS = 0.5
# In a near-duplicate cluster, windows replicate almost every set and recursion would blow up. Only
# accept a split if it reduces sum(size ** SIZE_POWER) to at most MAX_SHARE of its previous value.
SIZE_POWER, MAX_SHARE = 1.5, 0.9
# Separator between the two cell names in a window name.
BETWEEN = "-"
MAX_DEPTH = 30
LEAF_SETS, TILE_SETS, TILE_COLUMNS = 32, 512, 4096
ROUNDING = 1e-9


class Sets(NamedTuple):
    """The shingle sets in a region. Pairs with overlapping ``apart`` bits are compared elsewhere.

    ``shingles`` may be delta-encoded against a centre shared by the whole region, which preserves
    the symmetric difference between any two sets. ``size`` is always the original set size.
    """

    node: np.ndarray
    copies: np.ndarray
    size: np.ndarray
    apart: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> "Sets":
        """Load sets from an Arrow table with the ``MEMBERS`` schema."""
        numeric_columns = (table[name].to_numpy() for name in cls._fields[:4])
        return cls(*numeric_columns, *unpack_binary(table["shingles"], np.int64))

    def table(self) -> pa.Table:
        """Convert the sets to an Arrow table with the ``MEMBERS`` schema."""
        return pa.table(
            [*self[:4], pack_binary(self.shingles, self.offsets)], self._fields[:5]
        )

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        numeric_columns = (column[indices] for column in self[:4])
        return Sets(
            *numeric_columns,
            self.shingles[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def centre(self) -> np.ndarray:
        """Return the shingles that appear in more than half of the sets."""
        shingles, counts = np.unique(self.shingles, return_counts=True)
        return shingles[2 * counts > len(self.node)]

    def relative_to(self, centre: np.ndarray) -> "Sets":
        """Encode each set as its symmetric difference from ``centre`` (small for near-duplicates)."""
        shingle_sets = np.split(self.shingles, self.offsets[1:-1])
        deltas = [
            np.setxor1d(shingles, centre, assume_unique=True)
            for shingles in shingle_sets
        ]
        offsets = lengths_to_offsets([len(shingles) for shingles in deltas])
        return self._replace(shingles=np.concatenate(deltas), offsets=offsets)


def side_bits(depth: int) -> tuple[int, int]:
    """Return the ``apart`` bits for the two sides of a window created at ``depth``."""
    return 2 << 2 * depth, 4 << 2 * depth


def overlaps(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the left and right sets."""
    shared_counts = _intersection_sizes(
        left.shingles, left.offsets, right.shingles, right.offsets
    )
    diff_sizes = (
        np.diff(left.offsets)[:, None] + np.diff(right.offsets) - 2 * shared_counts
    )
    size_sums = left.size[:, None] + right.size
    return (size_sums - diff_sizes) // 2, (size_sums + diff_sizes) // 2


def partition_by_pivots(
    members: Sets, sample: Sets, radius: float, depth: int
) -> Iterator[tuple[str, Sets]]:
    """Partition members into named cells and windows using well-separated pivots from ``sample``."""
    sample_distances = _jaccard_distances(sample, sample)
    pivots = []
    for candidate in np.argsort(sample.node):
        if np.all(sample_distances[candidate, pivots] > CELL_RADIUS):
            pivots.append(candidate)
    distances = _jaccard_distances(members, sample.take(np.array(pivots)))
    min_distance = distances.min(axis=1)
    cell_ids = np.where(
        min_distance <= CELL_RADIUS, distances.argmin(axis=1), len(pivots)
    )
    distance_bound = np.minimum(min_distance + radius, CELL_RADIUS) + radius + ROUNDING
    near_outer_cell = min_distance + radius + ROUNDING > CELL_RADIUS
    near_cell = np.column_stack([distances <= distance_bound[:, None], near_outer_cell])

    for cell_id in np.unique(cell_ids):
        yield f"{cell_id}", members.take(np.flatnonzero(cell_ids == cell_id))
    for cell_a, cell_b in combinations(range(len(pivots) + 1), 2):
        window_indices = np.flatnonzero(
            (cell_ids == cell_a) & near_cell[:, cell_b]
            | (cell_ids == cell_b) & near_cell[:, cell_a]
        )
        if window_indices.size:
            window = members.take(window_indices)
            side_mask = np.where(cell_ids[window_indices] == cell_a, *side_bits(depth))
            yield f"{cell_a}{BETWEEN}{cell_b}", window._replace(
                apart=window.apart | side_mask
            )


def join_regions(table: pa.Table, threshold: Fraction, depth: int) -> pa.Table:
    """Self-join the members of each ``region``, skipping pairs that share an ``earlier`` region.

    Returns ``LINKS`` rows: link counts and node-to-root star edges rather than all matching pairs.
    """
    table = table.sort_by("region")
    members = Sets.read(table)._replace(node=np.arange(len(table)))
    earlier = table["earlier"].combine_chunks()
    has_earlier = np.diff(earlier.offsets) > 0
    n_links = np.zeros(len(table), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(run_offsets(table["region"].to_numpy())):
        for left, right in _iter_tiles(
            members.take(np.arange(start, end)), float(1 - threshold), depth
        ):
            intersection, union = overlaps(left, right)
            linked = intersection * threshold.denominator >= union * threshold.numerator
            linked &= left.apart[:, None] & right.apart == 0
            if has_earlier[left.node].any() and has_earlier[right.node].any():
                earlier_by_side = (earlier.take(side.node) for side in (left, right))
                flat_arrays = (
                    array.to_numpy()
                    for regions in earlier_by_side
                    for array in (regions.values, regions.offsets)
                )
                linked &= _intersection_sizes(*flat_arrays) == 0
            rows, columns = np.nonzero(np.triu(linked, 1) if left is right else linked)
            np.add.at(n_links, left.node[rows], right.copies[columns])
            np.add.at(n_links, right.node[columns], left.copies[rows])
            pairs = left.node[rows], right.node[columns]
            edges.append(
                local_connected_components(*pairs) if len(rows) > LEAF_SETS else pairs
            )
    linked, roots = local_connected_components(*np.concatenate(edges, axis=1))
    node_ids = table["node"].to_numpy()
    return pa.table(
        {"node": node_ids[linked], "root": node_ids[roots], "n_links": n_links[linked]}
    )


def _iter_tiles(region: Sets, radius: float, depth: int) -> Iterator[tuple[Sets, Sets]]:
    """Partition recursively until splitting stops helping, then yield the tile pairs to compare."""
    n_sets = len(region.node)
    if not _has_pairs(region):
        return
    if n_sets > LEAF_SETS and depth < MAX_DEPTH:
        sampling_keys = mix_bits((region.node * MAX_DEPTH + depth).astype(np.uint64))
        sample_indices = np.argsort(sampling_keys)[:PIVOT_SAMPLE]
        region = region.relative_to(region.take(sample_indices).centre())
        partitions = [
            part
            for _, part in partition_by_pivots(
                region, region.take(sample_indices), radius, depth
            )
        ]
        split_cost = sum(
            len(part.node) ** SIZE_POWER for part in filter(_has_pairs, partitions)
        )
        if split_cost <= MAX_SHARE * n_sets**SIZE_POWER:
            for part in partitions:
                yield from _iter_tiles(part, radius, depth + 1)
            return
    order = np.argsort(region.apart, kind="stable")
    tiles = [
        region.take(order[start : start + TILE_SETS])
        for start in range(0, n_sets, TILE_SETS)
    ]
    for left, right in combinations_with_replacement(tiles, 2):
        if not np.bitwise_and.reduce(left.apart) & np.bitwise_and.reduce(right.apart):
            yield left, right


def _has_pairs(region: Sets) -> bool:
    return len(region.node) > 1 and not np.bitwise_and.reduce(region.apart)


def _jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    intersection, union = overlaps(left, right)
    return 1 - intersection / union


def _intersection_sizes(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right lists."""
    shared_values = np.intersect1d(
        _distinct(left), _distinct(right), assume_unique=True
    )
    counts = np.zeros((len(left_offsets) - 1, len(right_offsets) - 1), np.int64)
    matrix_iters = _iter_incidence_matrices(
        left, left_offsets, shared_values
    ), _iter_incidence_matrices(right, right_offsets, shared_values)
    for left_matrix, right_matrix in zip(*matrix_iters, strict=True):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def _iter_incidence_matrices(
    values: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded-width incidence matrices marking which sorted ``columns`` each list contains."""
    if not columns.size:
        return
    col_indices = np.searchsorted(columns, values)
    is_present = columns.take(col_indices, mode="clip") == values
    row_indices = parent_indices(offsets)[is_present]
    col_indices = col_indices[is_present]
    for start in range(0, len(columns), TILE_COLUMNS):
        width = min(TILE_COLUMNS, len(columns) - start)
        in_tile = (col_indices >= start) & (col_indices < start + width)
        matrix = np.zeros((len(offsets) - 1, width), np.float32)
        matrix[row_indices[in_tile], col_indices[in_tile] - start] = 1
        yield matrix
