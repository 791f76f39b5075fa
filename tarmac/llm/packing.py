"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Pieces are hash-partitioned into bounded-size groups, each with a representative length
distribution, and each group is packed independently. Pieces are placed longest first into the open
sequence with the smallest remaining capacity that fits. If none fits, a new sequence is opened at
the length with the lowest estimated cost per token. Finally, each sequence is shrunk to the
cheapest length that fits its contents.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarmac.llm.columns import SPACE, WORD, text_or_empty, word_count
from tarmac.llm.tasks import in_buckets
from tarmac.operators.joins import join_null_safe
from tarmac.sources.scratch import materialize

SEQUENCES_PER_GROUP = 2**32
COPIES_PER_ROW = 10_000
PLACEMENT_COLUMN_TYPES = {"sequence_id": "long", "offset": "int", "capacity": "int"}


def training_costs(
    lengths: Sequence[int], overhead: int = 32, width: int = 4096
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: overhead + length + quadratic attention."""
    return {length: overhead + length + length**2 / (12 * width) for length in lengths}


def pack_sequences(
    docs: DataFrame,
    size: Column,
    costs: Mapping[int, float],
    key_cols: Sequence[str] = ("doc_id",),
    group_pieces: int = 20_000,
) -> DataFrame:
    """Assign all document tokens to sequences; ``costs`` maps each allowed length to its cost.

    Returns one row per piece with ``key_cols``, ``copy``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset``, and the sequence's ``capacity``. Only documents
    exceeding the maximum length are split, into pieces of that length plus a remainder.

    A document with a null, zero or negative size yields one row of length 0 with no sequence. Rows
    with the same key (null-safe) and size are all packed, with a zero-based ``copy`` index. Ties
    are broken by key, so the result is independent of row order. Other columns are ignored. Empty
    input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    max_length, costs = max(costs), dict(costs)
    n_tokens = greatest(size.cast("long"), lit(0))
    doc_sizes = docs.groupBy(
        struct(*key_cols).alias("id"), n_tokens.alias("size")
    ).count()
    doc_sizes = materialize(doc_sizes, "packing")
    n_pieces = doc_sizes.agg(
        F.sum(col("count") * ceil(col("size") / max_length))
    ).first()[0]

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("id", "copy", "start")]
        group = group.drop_columns("bucket").sort_by(
            [("length", "descending"), *tie_breakers]
        )
        sequence_ids, offsets, capacities = pack_best_fit(
            group["length"].to_pylist(), costs
        )
        base_id = key[0].as_py() * SEQUENCES_PER_GROUP
        return (
            group.append_column(
                "sequence_id",
                pa.array([base_id + local_id for local_id in sequence_ids]),
            )
            .append_column("offset", pa.array(offsets, pa.int32()))
            .append_column(
                "capacity", pa.array(capacities, pa.int32()).take(sequence_ids)
            )
        )

    pieces = _split_into_pieces(doc_sizes, max_length)
    null_placement = {
        name: lit(None).cast(dtype) for name, dtype in PLACEMENT_COLUMN_TYPES.items()
    }
    empty_pieces = _split_into_pieces(
        doc_sizes.filter("size = 0"), max_length
    ).withColumns(null_placement)
    groups = in_buckets(
        pieces.filter("length > 0"), struct(*pieces.columns), n_pieces, group_pieces
    )
    packed = groups.applyInArrow(pack_group, empty_pieces.schema)
    return packed.unionByName(empty_pieces).select(
        "id.*", *empty_pieces.drop("id").columns
    )


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float],
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents by word count and assemble the resulting sequences.

    Returns one row per ``sequence_id`` with its ``capacity``, ``n_words``, and ordered arrays of
    its pieces' ``doc_ids``, ``starts`` (word offsets) and ``texts``. Whitespace is preserved, so
    concatenating a document's pieces reproduces its text. Documents with no words are dropped;
    other rows are handled as in ``pack_sequences``.
    """
    content = text_or_empty(text)
    keyed_docs = docs.select(id_col, xxhash64(content), content).toDF(
        "id", "variant", "text"
    )
    size = word_count(col("text"))
    pieces = pack_sequences(keyed_docs, size, costs, ["id", "variant"]).filter(
        "length > 0"
    )
    with_text = join_null_safe(
        materialize(pieces, "packing"),
        keyed_docs.dropDuplicates(["id", "variant"]),
        ["id", "variant"],
    )
    words_with_spaces = regexp_extract_all("text", lit(f"{SPACE}*+{WORD}{SPACE}*"), 0)
    sliced_text = array_join(
        F.slice(words_with_spaces, col("start") + 1, col("length")), ""
    )
    is_whole_doc = (col("start") == 0) & (col("length") < max(costs))
    piece_text = when(is_whole_doc, col("text")).otherwise(sliced_text).alias("text")
    piece = struct("offset", "id", "start", piece_text).alias("piece")
    # Repartition first: map-side partial aggregation of collect_list would not reduce shuffle size.
    partitioned = with_text.select(
        "sequence_id", "capacity", "length", piece
    ).repartition("sequence_id")
    sequences = partitioned.groupBy("sequence_id", "capacity").agg(
        F.sum("length").alias("n_words"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    field_by_column = {"doc_ids": "id", "starts": "start", "texts": "text"}
    array_columns = {
        name: col("pieces")[field] for name, field in field_by_column.items()
    }
    return sequences.withColumns(array_columns).drop("pieces")


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack descending lengths; return per-piece sequence IDs and offsets, and sequence capacities."""
    pending = list(reversed(lengths))
    open_sequences: list[tuple[int, int]] = []
    used_tokens, sequence_ids, offsets = [], [], []
    while pending:
        length = pending.pop()
        best_fit_index = bisect_left(open_sequences, (length, 0))
        if best_fit_index < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit_index)
        else:
            free_space = _choose_capacity(length, pending, costs)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        if free_space > length:
            insort(open_sequences, (free_space - length, sequence_id))
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    capacities = [
        next(size for size in capacities_by_cost if size >= used)
        for used in used_tokens
    ]
    return sequence_ids, offsets, capacities


def _choose_capacity(
    length: int, pending: Sequence[int], costs: Mapping[int, float]
) -> int:
    """Return the capacity with the lowest cost per token when greedily filled from ``pending``."""

    def cost_per_token(capacity: int) -> float:
        used, end = length, len(pending)
        while (end := bisect_right(pending, capacity - used, hi=end) - 1) >= 0:
            used += pending[end]
        return costs[capacity] / used

    return min(
        (capacity for capacity in sorted(costs) if capacity >= length),
        key=cost_per_token,
    )


def _split_into_pieces(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    """Explode (id, size, count) rows into pieces, batching the copies to bound array size."""
    last_copy = col("count") - 1
    batch_starts = sequence(lit(0), last_copy, lit(COPIES_PER_ROW))
    copy_indices = sequence(
        "first", least(col("first") + (COPIES_PER_ROW - 1), last_copy)
    )
    piece_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    length = least(col("size") - col("start"), lit(max_length)).cast("int")
    return (
        doc_sizes.withColumn("first", explode(batch_starts))
        .withColumn("copy", explode(copy_indices))
        .withColumn("start", explode(piece_starts))
        .select("id", "copy", "start", length.alias("length"))
    )
