"""Process a corpus in blocks, with access to the corpus-wide frequency of each fingerprint.

Deduplication starts by finding the few features that occur more than once. Texts are partitioned
by digest into blocks of a few megabytes, so exact duplicates are co-located and counted once. Each
block pre-aggregates its fingerprint counts and shuffles them to buckets, which sum the counts and
return totals only for repeated fingerprints. A fingerprint present in every text therefore costs
one entry per block, and the texts are shuffled once although they are read twice.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tarmac.llm.arrays import parent_indices, pack_binary, run_offsets, unpack_binary
from tarmac.llm.columns import DIGEST_BYTES
from tarmac.llm.tasks import repartition_and_group

BLOCK_BYTES = 4 * 2**20
PACKET_SCHEMA = "block long, bucket long, codes binary, counts binary"


class TextBlock(NamedTuple):
    """Distinct texts sorted by digest, with the row count for each."""

    number: int
    digests: pa.Array
    copies: np.ndarray
    texts: pa.Array


FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_blocks(
    df: DataFrame,
    text: Column,
    fingerprint_fn: Callable[[pa.Array], np.ndarray],
    block_fn: Callable[[TextBlock, FrequencyLookup], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``block_fn(block, get_frequencies)`` to every block; ``text`` must not be null.

    ``get_frequencies`` returns how often ``fingerprint_fn`` emits each 64-bit value across all
    distinct texts. Only 32 bits of a value are sent to its bucket, so collisions are possible: a
    frequency may be overestimated but never underestimated, and it is the same in every block.
    """
    texts_df = df.select(text.cast("binary").alias("text"))
    total_bytes = texts_df.agg(F.sum(length("text") + DIGEST_BYTES)).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def to_codes(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % (num_blocks << 32)

    def partition_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_assign_blocks(batch["text"], num_blocks) for batch in batches)

    def count_codes(table: pa.Table) -> pa.Table:
        block = _build_block(table)
        codes, counts = np.unique(
            to_codes(fingerprint_fn(block.texts)), return_counts=True
        )
        return _encode_packets(np.full(len(codes), block.number), codes, counts)

    def process_block(table: pa.Table, frequency_packets: pa.Table) -> pa.Table:
        _, codes, counts = _decode_packets(frequency_packets)

        def get_frequencies(fingerprints: np.ndarray) -> np.ndarray:
            indices = pc.index_in(to_codes(fingerprints), pa.array(codes)).fill_null(-1)
            return np.append(counts, 1)[indices.to_numpy()]

        return block_fn(_build_block(table), get_frequencies)

    keyed_df = texts_df.mapInArrow(
        partition_texts, "block long, digest binary, copies long, text binary"
    )
    blocks = repartition_and_group(keyed_df, num_blocks, "block")
    buckets = repartition_and_group(
        blocks.applyInArrow(count_codes, PACKET_SCHEMA), num_blocks, "bucket"
    )
    totals_df = buckets.applyInArrow(_aggregate_frequencies, PACKET_SCHEMA)
    return blocks.cogroup(
        repartition_and_group(totals_df, num_blocks, "block")
    ).applyInArrow(process_block, schema)


def _assign_blocks(texts: pa.Array, num_blocks: int) -> pa.RecordBatch:
    """Assign texts to blocks, deduplicating each batch before the shuffle to avoid skew."""
    unique_texts, counts = pc.value_counts(texts).flatten()
    digests = [
        hashlib.sha256(text.as_buffer()).digest()[:DIGEST_BYTES]
        for text in unique_texts
    ]
    return pa.record_batch(
        {
            "block": pa.array(
                [int.from_bytes(digest) % num_blocks for digest in digests], pa.int64()
            ),
            "digest": pa.array(digests, pa.binary()),
            "copies": counts,
            "text": unique_texts,
        }
    )


def _build_block(table: pa.Table) -> TextBlock:
    order = pc.sort_indices(table["digest"]).to_numpy()
    run_starts = run_offsets(table["digest"].to_numpy()[order])[:-1]
    unique_rows = table.take(order[run_starts])
    return TextBlock(
        table["block"][0].as_py(),
        unique_rows["digest"].combine_chunks(),
        np.add.reduceat(table["copies"].to_numpy()[order], run_starts),
        unique_rows["text"].combine_chunks(),
    )


def _aggregate_frequencies(packets: pa.Table) -> pa.Table:
    blocks, codes, counts = _decode_packets(packets)
    _, inverse = np.unique(codes, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    is_repeated = totals > 1
    return _encode_packets(blocks[is_repeated], codes[is_repeated], totals[is_repeated])


def _encode_packets(
    blocks: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one row."""
    buckets = (codes >> 32).astype(np.int64)
    offsets = run_offsets(blocks << 32 | buckets)
    return pa.table(
        {
            "block": blocks[offsets[:-1]],
            "bucket": buckets[offsets[:-1]],
            "codes": pack_binary(codes.astype(np.uint32), offsets),
            "counts": pack_binary(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, offsets = unpack_binary(packets["codes"], np.uint32)
    packet_idx = parent_indices(offsets)
    codes = packets["bucket"].to_numpy().astype(np.uint64)[packet_idx] << 32 | low_bits
    return (
        packets["block"].to_numpy()[packet_idx],
        codes,
        unpack_binary(packets["counts"], np.uint32)[0],
    )
