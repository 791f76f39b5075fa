"""Remove duplicate word sequences using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into blocks by anchor (see ``repeats``),
and each block is indexed with a suffix array. Each document segment is factorized greedily: take
the longest word sequence that occurs elsewhere in the reference, then continue from its end.
Factors at least one window long are duplicates. A repeated window may also cross the boundary
between two factors, so those windows are looked up separately.

Only the block with a segment's anchor can contain one of its windows, so parsing against that block
is equivalent to parsing against every block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, flatten

from tarmac.llm.arrays import concat_ranges, split_words
from tarmac.llm.columns import (
    join_results,
    digest,
    map_span_gaps,
    bind_once,
    text_or_empty,
    words,
)
from tarmac.llm.repeats import (
    SPAN_LIST_SCHEMA,
    TaskLimits,
    MatchStrategy,
    Segments,
    Symbols,
    find_repeated_spans,
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    text: str = "text",
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add ``removed`` (spans covered by repeated ``window``-word sequences) and ``kept`` columns.

    All occurrences are removed, including overlapping ones and repeats within a document. Words are
    compared exactly, ignoring the whitespace between them. Spans are word offsets, and ``kept``
    holds the remaining words joined by single spaces.

    Null text is treated as empty. Text shorter than the window is kept even if duplicated.
    Identical rows count as duplicates of each other. Texts are never truncated, and no other column
    is read. All rows are preserved, and existing ``removed`` and ``kept`` columns are replaced.
    Empty input gives an empty result.
    """
    content = text_or_empty(text)
    spans = find_repeated_spans(
        docs,
        content,
        MatchStrategy(_to_word_symbols, _find_long_factors),
        window,
        limits,
    )

    def build_outputs(_, result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array().cast(SPAN_LIST_SCHEMA))

        def remove_spans(tokens: Column) -> Column:
            gaps = map_span_gaps(
                removed, F.size(tokens), lambda pos, size: F.slice(tokens, pos, size)
            )
            return array_join(flatten(gaps), " ")

        return {"removed": removed, "kept": bind_once(words(content), remove_spans)}

    return join_results(docs, {"key": digest(content)}, spans, build_outputs)


class ReferenceIndex:
    """A suffix array over passages, built by prefix doubling.

    Each passage ends with a unique sentinel so that matches cannot extend into the next. Passage i
    occupies ``starts[i]:ends[i]``.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + passage_ids
        self.ends = offsets[1:] + passage_ids
        rank = np.insert(
            codes.astype(np.int64) + len(passage_ids), offsets[1:], passage_ids
        )
        self._ranks = []
        while rank.max() + 1 < len(rank):
            shifted_rank = np.roll(rank, -(1 << len(self._ranks)))
            self._ranks.append(rank.astype(np.int32))
            rank = np.unique(rank * len(rank) + shifted_rank, return_inverse=True)[1]
        self._place = rank
        self._order = np.empty_like(rank)
        self._order[rank] = np.arange(len(rank))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest word sequence at each position that occurs elsewhere."""
        rank = self._place[positions]
        prev_suffix, next_suffix = (
            self._order.take(rank + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._common(positions, prev_suffix), self._common(positions, next_suffix)
        )

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros_like(left)
        for level, rank in reversed(list(enumerate(self._ranks))):
            lcp += (rank[left + lcp] == rank[right + lcp]) * (1 << level)
        return lcp


def _to_word_symbols(texts: pa.Array) -> Symbols:
    tokens = split_words(texts)

    def slice_bytes(start: int, end: int) -> bytes:
        return tokens.data[tokens.starts[start] : tokens.ends[end - 1]].tobytes()

    return Symbols(tokens.hashes(), tokens.offsets, slice_bytes)


def _find_long_factors(
    segments: Segments, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize all segments of a block in lockstep, one factor per segment per iteration."""
    tokens = split_words(segments.texts)
    reference = ReferenceIndex(tokens.codes, tokens.offsets)
    pos = reference.starts
    last_start = reference.ends - window
    starts, ends = [], []
    while pos.size:
        length = reference.longest_match(pos)
        boundary = pos + np.maximum(length, 1)
        first_start = np.maximum(pos, boundary - window) + 1
        crossing_starts = concat_ranges(
            first_start,
            np.maximum(np.minimum(boundary, last_start + 1) - first_start, 0),
        )
        crossing_starts = crossing_starts[
            reference.longest_match(crossing_starts) >= window
        ]
        starts += [pos[length >= window], crossing_starts]
        ends += [boundary[length >= window], crossing_starts + window]
        is_active = boundary <= last_start
        pos = boundary[is_active]
        last_start = last_start[is_active]
    start = np.concatenate(starts)
    end = np.concatenate(ends)
    segment_idx = np.searchsorted(reference.starts, start, "right") - 1
    return (
        segment_idx,
        start - reference.starts[segment_idx],
        end - reference.starts[segment_idx],
    )
