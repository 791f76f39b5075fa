"""NumPy array helpers used inside Spark tasks.

Ragged arrays are stored as one flat array plus ``offsets``: the start of each list, followed by
the end of the last.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of lists totalling at most ``max_size`` elements, or one longer list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols to 64 bits, in O(log width) passes."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < width:
        return symbols[:0]
    hashes, hash_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hash_width] * pow(GOLDEN, hash_width, 2**64) + hashes[hash_width:]
        )
        hash_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN + symbols[hash_width:]
            hash_width += 1
    return mix_bits(hashes)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column without nulls into a flat ``dtype`` array and its offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists as a binary column, which Spark transfers much faster than an array column."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buf, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` into ``vocabulary``, with byte ranges in ``data``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize UTF-8 texts on ASCII whitespace."""
    data, text_offsets = unpack_binary(
        pc.binary_join_element_wise(texts, b"", b" "), np.uint8
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_and_gaps = pack_binary(data, np.append(boundaries, len(data)))
    encoded = words_and_gaps.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), offsets, encoded.dictionary, data, starts, ends
    )
