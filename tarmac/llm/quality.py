"""Select documents similar to high-quality examples using importance resampling.

Two hashed bag-of-n-grams models are fitted, one on the examples (the target) and one on the full
raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Texts are only scanned, never shuffled.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tarmac.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    mix_bits,
    iter_chunk_bounds,
    split_words,
    unpack_binary,
)
from tarmac.llm.columns import text_or_empty, unique_column_name
from tarmac.llm.thresholds import KEY_BITS, budget_thresholds
from tarmac.sources.records import from_records
from tarmac.sources.scratch import Materializer, workspace

BUCKET_BITS = 16
# Bytes of text hashed per chunk; the n-grams need about 40x as much memory. Doesn't affect results.
CHUNK_BYTES = 2**19
# Log weights are summed in fixed point (units of 1 / FIXED_POINT_SCALE) so all passes match exactly.
FIXED_POINT_SCALE = 2**20
# Log weights of longer texts are normalised to this many words. Otherwise small differences from
# the target, such as a rarer language, would accumulate and length would dominate the selection.
PASSAGE_WORDS = 64
# Additive smoothing for each bucket's target count and its expected count under the raw corpus, so
# that a small example set doesn't over-penalise n-grams it happens not to contain.
PRIOR_COUNT = 20
# A word's shape is a bitmask of the classes it contains. Non-ASCII bytes count as lowercase.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)


def importance_resample(
    docs: DataFrame,
    target_ids: DataFrame,
    keep: int | None = None,
    id_col: str = "doc_id",
    text: str = "text",
    max_examples: int = 500_000,
    min_log_weight: float = -20.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``log_weight`` and a ``kept`` flag marking a sample of size ``keep``.

    The target model is fitted on the documents listed in the single-column ``target_ids``,
    downsampled by hash to at most ``max_examples`` IDs. The raw model is fitted on all documents.
    ``keep`` defaults to the number of documents with a log weight of at least ``min_log_weight``,
    which sizes the sample to cover all but those that clearly differ from the target.

    The log weight is 0 for null or empty text, and for all texts if there are no examples. Texts
    are never truncated. Target IDs are deduplicated and nulls are ignored. Rows with the same ID
    and text tie and are selected or rejected together, whichever brings the count closer to
    ``keep``. All rows are preserved, and existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    content = text_or_empty(text).cast("binary")
    log_ratios = _fit_log_ratios(
        docs.select(id_col, content).toDF("id", "text"), target_ids, max_examples
    )

    @arrow_udf("long")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = []
        for buckets, offsets in _hash_ngrams(texts):
            sums = np.diff(lengths_to_offsets(log_ratios[buckets].sum(axis=0))[offsets])
            weights.append(
                sums * PASSAGE_WORDS // np.maximum(np.diff(offsets), PASSAGE_WORDS)
            )
        return pa.chunked_array(weights, pa.int64()).combine_chunks()

    weight_col = unique_column_name(docs, "_weight")
    weighted_docs = docs.withColumn(weight_col, compute_log_weights(content))
    noise = _gumbel_noise(xxhash64(lit(seed), id_col, content)) * FIXED_POINT_SCALE
    sampling_key = 2 ** (KEY_BITS - 1) - col(weight_col) - noise.cast("long")
    with workspace(docs.sparkSession, "quality") as materializer:
        candidates = materializer(
            weighted_docs.select(lit(0), sampling_key, weight_col).toDF(
                "group", "key", "weight"
            )
        )
        threshold = _find_top_k_threshold(
            candidates, keep, min_log_weight, materializer
        )
    output_columns = {
        "log_weight": col(weight_col) / FIXED_POINT_SCALE,
        "kept": sampling_key < threshold,
    }
    return weighted_docs.withColumns(output_columns).drop(weight_col)


def _fit_log_ratios(
    texts: DataFrame, target_ids: DataFrame, max_examples: int
) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio, scaled by ``FIXED_POINT_SCALE``."""
    ids = target_ids.toDF("id").dropna().distinct()
    sampling_key = pmod(xxhash64("id"), ids.count() + 1)
    sampled_ids = (
        ids.filter(sampling_key <= 2 * max_examples)
        .orderBy(sampling_key, "id")
        .limit(max_examples)
    )
    examples = sampled_ids.withColumn("example", lit(True))
    labelled_texts = texts.join(broadcast(examples), "id", "left").select(
        "text", "example"
    )
    partial_counts = labelled_texts.mapInArrow(
        _count_ngram_buckets, "bucket long, raw long, target long"
    )
    counts = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in counts.columns
    )
    log_ratios = np.zeros(2**BUCKET_BITS, np.int64)
    if target_counts.any():
        expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
        ratios = (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
        log_ratios[buckets] = np.rint(FIXED_POINT_SCALE * np.log(ratios))
    return log_ratios


def _count_ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    non_target_counts, target_counts = np.zeros((2, 2**BUCKET_BITS), np.int64)
    for batch in batches:
        for counts, predicate in (non_target_counts, pc.is_null), (
            target_counts,
            pc.is_valid,
        ):
            for buckets, _ in _hash_ngrams(
                batch["text"].filter(predicate(batch["example"]))
            ):
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
    raw_counts = non_target_counts + target_counts
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a (3, n_words) array of hash buckets and the text offsets for each chunk of texts.

    Each word has three features: its unigram, the bigram ending at it, and that bigram's word
    shapes. Shapes generalise to low-quality text made of ordinary words. A word that repeats the
    previous word gets a distinct shape.
    """
    class_bit = np.ones(256, np.uint64)
    for bit, characters in enumerate(CHARACTER_CLASSES):
        class_bit[list(characters.encode())] = 1 << bit
    for start, end in iter_chunk_bounds(
        lengths_to_offsets(pc.binary_length(texts)), CHUNK_BYTES
    ):
        words = split_words(texts[start:end])
        vocab_bytes, vocab_offsets = unpack_binary(words.vocabulary, np.uint8)
        class_masks = np.bitwise_or.reduceat(
            class_bit[vocab_bytes], vocab_offsets[:-1]
        )[words.codes]
        word_hashes = words.hashes()
        prev_word_hashes = _lag_values(word_hashes, words.offsets)
        shapes = class_masks << 1 | (word_hashes == prev_word_hashes)
        prev_shapes = _lag_values(shapes, words.offsets)
        ngrams = [
            word_hashes,
            mix_bits(prev_word_hashes * GOLDEN + word_hashes),
            mix_bits(prev_shapes * GOLDEN + shapes),
        ]
        yield (np.stack(ngrams) >> 64 - BUCKET_BITS).view(np.int64), words.offsets


def _lag_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _gumbel_noise(hash_value: Column) -> Column:
    uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
    return -log(-log(uniform))


def _find_top_k_threshold(
    candidates: DataFrame,
    keep: int | None,
    min_log_weight: float,
    materializer: Materializer,
) -> int:
    """Find the key threshold with ``keep`` rows below it, using histograms over the key range."""
    eligible_count = count_if(col("weight") >= min_log_weight * FIXED_POINT_SCALE)
    stats = candidates.agg(count("*"), F.min("key"), F.max("key"), eligible_count)
    n_rows, min_key, max_key, n_eligible = stats.first()
    keep = n_eligible if keep is None else keep
    if not 0 < keep < n_rows:
        return 2**KEY_BITS if keep > 0 else 0
    scale = 2**KEY_BITS // (max_key - min_key + 1)
    scaled_keys = candidates.withColumns(
        {"key": (col("key") - min_key) * scale, "amount": lit(1)}
    )
    budget = from_records(
        candidates.sparkSession, [(0, keep)], "group int, budget long"
    )
    threshold = budget_thresholds(scaled_keys, budget, materializer).first()[
        "threshold"
    ]
    return min_key + (threshold + scale - 1) // scale
