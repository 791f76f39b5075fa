"""Colocate text segments that may share a window, so that one task can match them exactly.

A window is a fixed number of consecutive symbols (bytes or words) in one text. Its anchor is its
minimizer: the shorter n-gram within it that has the smallest hash. The anchor depends only on the
window, so equal windows have equal anchors, and a window whose anchor is unique in the corpus is
also unique. Consecutive windows that share an anchor form a segment. Only segments with a repeated
anchor are shuffled, keyed by anchor, and the match strategy finds the repeated windows among them.

A skewed anchor, with too many segments for one task, is not matched directly. Its segments become
the input of another pass with longer n-grams, which deduplicates identical segments and
redistributes the rest.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from tarmac.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    iter_chunk_bounds,
    window_hashes,
)
from tarmac.llm.blocks import BLOCK_BYTES, TextBlock, FrequencyLookup, map_blocks
from tarmac.llm.columns import digest
from tarmac.llm.tasks import in_buckets
from tarmac.sources.scratch import Materializer, materialize, workspace

SPAN_SCHEMA = "digest binary, start long, end long"
SEGMENT_SCHEMA = (
    f"{SPAN_SCHEMA}, anchor long, lead long, frequency long, segment binary"
)
SPAN_LIST_SCHEMA = "array<struct<start: bigint, end: bigint>>"
WINDOWS_PER_PASS, MATCHED_BYTES = 2**15, 2**20
POSITION_BITS = 24


class Symbols(NamedTuple):
    """Texts encoded as flat ``values``, equal for equal symbols; ``cut`` returns a range's bytes."""

    values: np.ndarray
    offsets: np.ndarray
    cut: Callable[[int, int], bytes]


class Segments(NamedTuple):
    """Segments grouped by anchor: ``groups`` holds group offsets, ``leads`` each anchor's offset."""

    texts: pa.Array
    groups: np.ndarray
    leads: np.ndarray


class MatchStrategy(NamedTuple):
    """``read`` tokenizes texts; ``match`` returns the segment, start and end of repeated spans."""

    read: Callable[[pa.Array], Symbols]
    match: Callable[[Segments, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


class TaskLimits(NamedTuple):
    """Per-task size limits. These do not affect the result."""

    block_bytes: int = BLOCK_BYTES
    anchor_segments: int = 10_000


def find_repeated_spans(
    docs: DataFrame,
    text: Column,
    strategy: MatchStrategy,
    window: int,
    limits: TaskLimits,
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows in each affected text, with its digest ``key``.

    Spans are zero-based, end-exclusive symbol ranges. They are sorted, disjoint and non-adjacent.
    """
    if not 0 < window <= 2**POSITION_BITS - WINDOWS_PER_PASS:
        raise ValueError(f"Not a usable window: {window}")
    with workspace(docs.sparkSession, "repeats") as store:
        spans = _search_spans(
            docs, text, strategy, window, _gram_lengths(window), limits, store
        )
        return materialize(_merged(spans), "repeats")


def _gram_lengths(window: int) -> list[int]:
    """Return the n-gram length for each pass.

    In the last pass, texts are distinct single windows, so no anchor is skewed.
    """
    lengths = [(window + 1) // 2]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // 20)
    return [*lengths, window]


def _search_spans(
    df: DataFrame,
    text: Column,
    strategy: MatchStrategy,
    window: int,
    gram_lengths: list[int],
    limits: TaskLimits,
    store: Materializer,
) -> DataFrame:
    gram_length, *next_lengths = gram_lengths

    def compute_anchors(texts: pa.Array) -> np.ndarray:
        return _find_anchor_runs(strategy.read(texts), window, gram_length).anchor

    def segment_block(block: TextBlock, frequencies: FrequencyLookup) -> pa.Table:
        return _extract_segments(
            block, frequencies, strategy.read(block.texts), window, gram_length
        )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _matched(bucket, strategy, window)

    segments = store(
        map_blocks(
            df, text, compute_anchors, segment_block, SEGMENT_SCHEMA, limits.block_bytes
        )
    )
    is_skewed = (col("frequency") > limits.anchor_segments) & lit(bool(next_lengths))
    total_bytes, has_skew = segments.agg(
        F.sum(length("segment")), bool_or(is_skewed)
    ).first()
    matchable = segments.filter(col("segment").isNotNull() & ~is_skewed)
    buckets = in_buckets(matchable, col("anchor"), total_bytes, limits.block_bytes)
    resolved = segments.filter(col("segment").isNull()).select("digest", "start", "end")
    spans = resolved.unionByName(store(buckets.applyInArrow(match_bucket, SPAN_SCHEMA)))
    if not has_skew:
        return spans

    skewed = segments.filter(is_skewed)
    segment_spans = _search_spans(
        skewed, col("segment"), strategy, window, next_lengths, limits, store
    )
    segment_offsets = skewed.select(
        "digest", col("start").alias("at"), digest(col("segment")).alias("key")
    )
    joined = segment_offsets.join(store(_merged(segment_spans)), "key").select(
        "digest", "at", inline("spans")
    )
    shifted_bounds = [(col("at") + col(name)).alias(name) for name in ("start", "end")]
    return spans.unionByName(joined.select("digest", *shifted_bounds))


def _merged(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(span_window))
        .groupBy("digest", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    span_lists = merged_spans.groupBy("digest").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return span_lists.withColumnRenamed("digest", "key")


class _Runs(NamedTuple):
    """Per-segment text index, flat ``start`` and ``end`` offsets, anchor hash and anchor position."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(column[selection] for column in self))


def _find_anchor_runs(symbols: Symbols, window: int, gram_length: int) -> _Runs:
    """Find runs of windows sharing an anchor in the concatenated texts, then clip each to its text."""
    parts = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(symbols.values) - window + 1, WINDOWS_PER_PASS):
        hashes = window_hashes(
            symbols.values[offset : offset + WINDOWS_PER_PASS + window - 1], gram_length
        )
        hashes = hashes.view(np.int64)
        ranks = hashes >> POSITION_BITS << POSITION_BITS | np.arange(len(hashes))
        minima = _window_minima(ranks, window - gram_length + 1)
        bounds = run_offsets(minima)
        positions = minima[bounds[:-1]] % 2**POSITION_BITS
        parts.append(
            [
                offset + bounds[:-1],
                offset + bounds[1:] + window - 1,
                hashes[positions],
                offset + positions,
            ]
        )
    start, end, anchor, anchor_pos = np.concatenate(parts, axis=1)
    text_idx = np.searchsorted(symbols.offsets, anchor_pos, "right") - 1
    start = np.maximum(start, symbols.offsets[text_idx])
    end = np.minimum(end, symbols.offsets[text_idx + 1])
    return _Runs(text_idx, start, end, anchor.view(np.uint64), anchor_pos).take(
        end - start >= window
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_segments(
    block: TextBlock,
    frequencies: FrequencyLookup,
    symbols: Symbols,
    window: int,
    gram_length: int,
) -> pa.Table:
    """Return distinct segments with a repeated anchor, plus the spans of exact duplicates."""
    runs = _find_anchor_runs(symbols, window, gram_length)
    runs = runs.take(frequencies(runs.anchor) > 1)
    first_seen: dict[bytes, int] = {}
    segments = enumerate(map(symbols.cut, runs.start, runs.end))
    first_idx = np.fromiter(
        (first_seen.setdefault(segment, i) for i, segment in segments), np.int64
    )
    distinct = runs.take(np.fromiter(first_seen.values(), np.int64))
    duplicates = runs.take(np.bincount(first_idx)[first_idx] > 1)

    def to_span_columns(
        text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> dict:
        offset = symbols.offsets[text_idx]
        return {
            "digest": block.digests.take(text_idx),
            "start": start - offset,
            "end": end - offset,
        }

    is_boundary = np.ones(len(duplicates.text) + 1, bool)
    is_boundary[1:-1] = duplicates.start[1:] >= duplicates.end[:-1]
    duplicate_texts = np.flatnonzero(
        (block.copies > 1) & (np.diff(symbols.offsets) >= window)
    )
    match_columns = {
        "anchor": distinct.anchor.view(np.int64),
        "lead": distinct.anchor_at - distinct.start,
        "frequency": frequencies(distinct.anchor),
        "segment": pa.array(first_seen, pa.binary()),
    }
    tables = [
        to_span_columns(distinct.text, distinct.start, distinct.end) | match_columns,
        to_span_columns(
            duplicates.text[is_boundary[:-1]],
            duplicates.start[is_boundary[:-1]],
            duplicates.end[is_boundary[1:]],
        ),
        to_span_columns(
            duplicate_texts,
            symbols.offsets[duplicate_texts],
            symbols.offsets[duplicate_texts + 1],
        ),
    ]
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def _matched(bucket: pa.Table, strategy: MatchStrategy, window: int) -> pa.Table:
    """Return the repeated span of each segment in the bucket that has one.

    All windows of a segment overlap at its anchor, so its repeated windows form a single span.
    """
    bucket = bucket.sort_by("anchor")
    texts = bucket["segment"].combine_chunks()
    anchor_offsets = bucket["lead"].to_numpy()
    groups = run_offsets(bucket["anchor"].to_numpy())
    segment_starts = bucket["start"].to_numpy()
    starts = bucket["end"].to_numpy() - segment_starts
    ends = np.zeros_like(segment_starts)
    for first, last in iter_chunk_bounds(
        lengths_to_offsets(pc.binary_length(texts))[groups], MATCHED_BYTES
    ):
        low, high = groups[first], groups[last]
        segments = Segments(
            texts[low:high], groups[first : last + 1] - low, anchor_offsets[low:high]
        )
        segment_idx, start, end = strategy.match(segments, window)
        np.minimum.at(starts, low + segment_idx, start)
        np.maximum.at(ends, low + segment_idx, end)
    spans = {
        "digest": bucket["digest"],
        "start": segment_starts + starts,
        "end": segment_starts + ends,
    }
    return pa.table(spans).filter(starts < ends)
