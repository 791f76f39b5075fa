"""Remove duplicate byte sequences using suffix arrays sorted by hash comparison.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search uses
them to find the longest common prefix (LCP) of two suffixes, which gives a comparator for merge
sort. The result is verified byte by byte, and the sort is retried with a new base after a hash
collision.

The suffix arrays are sparse: they contain only suffixes that start at a repeated anchor (see
``repeats``), with one array for each direction. Two windows are equal if their anchors are at the
same offset and the forward and backward suffixes both match up to the window boundaries.
"""

import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, substring

from tarmac.llm.arrays import parent_indices, unpack_binary
from tarmac.llm.columns import (
    join_results,
    digest,
    map_span_gaps,
    bind_once,
    text_or_empty,
)
from tarmac.llm.repeats import (
    SPAN_LIST_SCHEMA,
    TaskLimits,
    MatchStrategy,
    Segments,
    Symbols,
    find_repeated_spans,
)

PRIME = 2**31 - 1


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    text: str = "text",
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add ``removed`` (spans covered by repeated ``window``-byte sequences) and ``kept`` columns.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches
    never cross document boundaries. Spans are UTF-8 byte offsets and may split a character, so
    ``kept`` is binary.

    Null text is treated as empty. Text shorter than the window is kept even if duplicated.
    Identical rows count as duplicates of each other. Texts are never truncated, and no other column
    is read. All rows are preserved, and existing ``removed`` and ``kept`` columns are replaced.
    Empty input gives an empty result.
    """
    content = text_or_empty(text).cast("binary")
    spans = find_repeated_spans(
        docs,
        content,
        MatchStrategy(_to_byte_symbols, _find_repeated_windows),
        window,
        limits,
    )

    def build_outputs(_, result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array().cast(SPAN_LIST_SCHEMA))

        def remove_spans(data: Column) -> Column:
            gaps = map_span_gaps(
                removed, F.length(data), lambda pos, size: substring(data, pos, size)
            )
            return array_join(gaps.cast("array<string>"), "").cast("binary")

        return {"removed": removed, "kept": bind_once(content, remove_spans)}

    return join_results(docs, {"key": digest(content)}, spans, build_outputs)


class SuffixArray(NamedTuple):
    """The sorted suffix ``order`` and, in ``common``, each suffix's LCP with its predecessor."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, lengths: np.ndarray) -> np.ndarray:
        """Return class ids by (length, suffix), equal for suffixes sharing a prefix of that length."""
        class_ids = np.cumsum(self.common < lengths[:, None], axis=1, dtype=np.int32)
        return class_ids[:, np.argsort(self.order)]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    prime: int = PRIME,
) -> SuffixArray:
    """Sort the suffixes ``starts:ends`` within each group. The first in a group has an LCP of -1."""
    rng = random.Random(0)
    while True:
        suffixes = _HashedSuffixes(data, starts, ends, rng.randrange(2, prime), prime)
        order = _merge_sort(suffixes, groups)
        non_first = np.setdiff1d(np.arange(len(order)), groups, assume_unique=True)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common(order[non_first - 1], order[non_first])
        if suffixes.verify(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)


class _HashedSuffixes:
    """Vectorized suffix comparator that takes O(log n) steps per pair."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        prime: int,
    ):
        self.data = data
        self.starts = starts
        self.lengths = ends - starts
        self.prime = prime
        powers = np.ones(1, np.int64)
        while (remaining := len(data) + 1 - len(powers)) > 0:
            powers = np.append(
                powers, powers[:remaining] * pow(base, len(powers), prime) % prime
            )
        self.weights = powers[starts]
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((powers[:-1] * data).view(np.uint64), out=self.prefixes[1:])

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. A hash collision can cause an overestimate."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), max_lcp)
            difference = (
                self._hash(left, probe) * self.weights[right]
                - self._hash(right, probe) * self.weights[left]
            )
            lcp = np.where(difference % self.prime == 0, probe, lcp)
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative, zero or positive value if the left suffix is smaller, equal or greater."""
        lcp = self.common(left, right)
        return self._byte(left, lcp) - self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is ordered and has exactly the given LCP."""
        left_byte = self._byte(left, lcp)
        right_byte = self._byte(right, lcp)
        raw = self.data.tobytes()
        ranges = zip(
            self.starts[left].tolist(), self.starts[right].tolist(), lcp.tolist()
        )
        return bool(np.all((left_byte < right_byte) | (left_byte < 0))) and all(
            raw[i : i + size] == raw[j : j + size] for i, j, size in ranges
        )

    def _hash(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        start = self.starts[suffix]
        return (
            (self.prefixes[start + length] - self.prefixes[start]) % self.prime
        ).view(np.int64)

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        value = self.data.take(self.starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.lengths[suffix], value, -1)


def _merge_sort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Sort by merging all adjacent runs at once, binary-searching each suffix in its paired run."""
    group_idx = parent_indices(groups)
    group_start = groups[group_idx]
    group_end = groups[group_idx + 1]
    positions = order = np.arange(len(group_idx))
    width = 1
    while width < np.diff(groups).max():
        run = (positions - group_start) // width
        is_right_run = run % 2
        other_start = np.minimum(group_start + (run ^ 1) * width, group_end)
        low = other_start.copy()
        high = np.minimum(other_start + width, group_end)
        while (active := np.flatnonzero(low < high)).size:
            mid = (low[active] + high[active]) // 2
            sorts_after = (
                suffixes.compare(order[mid], order[active]) < is_right_run[active]
            )
            low[active[sorts_after]] = mid[sorts_after] + 1
            high[active[~sorts_after]] = mid[~sorts_after]
        order = order[
            np.argsort(
                positions - is_right_run * width + low - other_start, kind="stable"
            )
        ]
        width *= 2
    return order


def _to_byte_symbols(texts: pa.Array) -> Symbols:
    data, offsets = unpack_binary(texts, np.uint8)
    return Symbols(data, offsets, lambda start, end: data[start:end].tobytes())


def _find_repeated_windows(
    segments: Segments, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = unpack_binary(segments.texts, np.uint8)
    starts, ends = offsets[:-1], offsets[1:]
    anchors = starts + segments.leads
    forward_sa = sort_suffixes(data, anchors, ends, segments.groups)
    backward_sa = sort_suffixes(
        data[::-1].copy(), len(data) - anchors, len(data) - starts, segments.groups
    )

    anchor_offsets = np.arange(segments.leads.max() + 1)
    in_bounds = (anchor_offsets[:, None] <= segments.leads) & (
        window - anchor_offsets[:, None] <= ends - anchors
    )
    anchor_offset, segment_idx = np.nonzero(in_bounds)
    left_class = backward_sa.classes(anchor_offsets)[in_bounds]
    right_class = forward_sa.classes(window - anchor_offsets)[in_bounds]
    num_classes = len(anchors) + 1
    window_keys = (anchor_offset * num_classes + left_class) * num_classes + right_class
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    is_repeated = counts[inverse] > 1
    start = (segments.leads[segment_idx] - anchor_offset)[is_repeated]
    return segment_idx[is_repeated], start, start + window
