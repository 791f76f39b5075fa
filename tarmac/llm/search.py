"""Exact top-k inner product search using vector-approximation files (VA-files).

A VA-file stores the exact vectors along with the cell each occupies in a coarse grid (Weber, Schek
and Blott, 1998). Scanning the cells gives lower and upper bounds on every score. Exact vectors are
then scored in descending order of upper bound, until the k-th best score exceeds the next bound.

Vectors are hash-partitioned into files and queries into batches, both of bounded size. Each
(batch, file) pair is processed in one task, which emits at most k rows per query.
"""

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tarmac.llm.arrays import to_matrix
from tarmac.operators.ordering import top_n_per_group
from tarmac.sources.scratch import materialize, workspace

HIT_SCHEMA = "query_id long, variant long, vec_id long, score long"
QUERIES_PER_SCAN = 64
# Below this squared norm, no inner product or partial sum overflows 64 bits.
MAX_SQUARED_LENGTH = 9e18


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    cell_bits: int = 5,
    file_values: int = 2**20,
    batch_values: int = 2**19,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have two columns: an integer id and an integer vector. A query is compared with
    every vector that has the same dimension and a different id. Ties go to the smaller id. The grid
    has 2 ** ``cell_bits`` cells per dimension. ``file_values`` and ``batch_values`` set the
    approximate number of components per file and batch. None of these three affects the result.

    Rows are skipped if the id or vector is null, or if the vector is empty, contains a null or is
    large enough to overflow a score. Each duplicate of a vector is a separate candidate, while
    duplicate queries are answered once. Different queries that share an id are ranked separately.
    If there are fewer than ``k`` candidates, all are returned. Empty inputs give an empty result.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and cell_bits from 1 to 8")

    def build_file(rows: pa.Table) -> pa.Table:
        rows = rows.take(
            np.repeat(np.arange(len(rows)), np.minimum(rows["count"].to_numpy(), k))
        )
        va_file = ApproximationFile.build(
            rows["id"].to_numpy(), to_matrix(rows["vector"]), cell_bits
        )
        keys = rows.select(["dimensions", "file", "batches"]).slice(0, 1)
        return keys.append_column("content", pa.array([va_file.to_bytes()]))

    def search_batch(batch: pa.Table, files: pa.Table) -> pa.Table:
        if not len(batch) or not len(files):
            return pa.table({})
        va_file = ApproximationFile.from_bytes(files["content"][0].as_py())
        query_idx, ids, scores = va_file.search(
            batch["id"].to_numpy(), to_matrix(batch["vector"]), k
        )
        query_keys = (
            batch.select(["id", "variant"])
            .take(query_idx)
            .rename_columns(["query_id", "variant"])
        )
        return query_keys.append_column("vec_id", pa.array(ids)).append_column(
            "score", pa.array(scores)
        )

    with workspace(vectors.sparkSession, "search") as store:
        valid_queries = store(_deduplicate_valid_vectors(queries))
        valid_vectors = store(_deduplicate_valid_vectors(vectors))
        shard_counts = store(
            _compute_shard_counts(valid_queries, lit(1), batch_values, "batches").join(
                _compute_shard_counts(
                    valid_vectors, least("count", lit(k)), file_values, "files"
                ),
                "dimensions",
            )
        )
        row_hash = xxhash64("id", "vector")
        files = (
            valid_vectors.join(shard_counts, "dimensions")
            .withColumn("file", pmod(row_hash, "files"))
            .groupBy("dimensions", "file")
            .applyInArrow(
                build_file, "dimensions int, file long, batches long, content binary"
            )
            .withColumn("batch", _explode_range("batches"))
        )
        batches = (
            valid_queries.join(shard_counts, "dimensions")
            .withColumns({"variant": row_hash, "batch": pmod(row_hash, "batches")})
            .withColumn("file", _explode_range("files"))
        )
        cogroup_keys = ("dimensions", "file", "batch")
        hits = (
            batches.groupBy(*cogroup_keys)
            .cogroup(files.groupBy(*cogroup_keys))
            .applyInArrow(search_batch, HIT_SCHEMA)
        )
        top_hits = top_n_per_group(
            hits, ["query_id", "variant"], [desc("score"), col("vec_id")], k
        )
        ranked = top_hits.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )
        return materialize(ranked, "search")


class ApproximationFile(NamedTuple):
    """Exact vectors, their grid ``cells``, and ``lowest``/``highest`` bounds by cell and dimension."""

    ids: np.ndarray
    exact: np.ndarray
    cells: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int
    ) -> "ApproximationFile":
        """Build a VA-file, binning each dimension by quantile so that cells are roughly balanced."""
        sorted_values = np.sort(vectors, axis=0)
        bin_edges = sorted_values[np.arange(2**cell_bits) * len(vectors) >> cell_bits]
        insertion_points = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(bin_edges.T, vectors.T)
        ]
        cells = (np.stack(insertion_points, axis=1) - 1).astype(np.uint8)
        upper_bounds = np.vstack([bin_edges[1:] - 1, sorted_values[-1:]])
        min_dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        return cls(ids, vectors.astype(min_dtype), cells, bin_edges, upper_bounds)

    @classmethod
    def from_bytes(cls, content: bytes) -> "ApproximationFile":
        """Deserialize the output of ``to_bytes``."""
        with np.load(io.BytesIO(content)) as arrays:
            return cls(**arrays)

    def to_bytes(self) -> bytes:
        """Serialize the file to a single binary value."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` hits as a (3, n) array of query index, vector id and score."""
        dims = np.arange(queries.shape[1])
        centers = ((self.highest + self.lowest) / 2)[self.cells, dims]
        radii = ((self.highest - self.lowest) / 2)[self.cells, dims]
        radii += (np.abs(centers) + radii) * (len(dims) + 4) * np.finfo(float).eps
        hits = []
        for start in range(0, len(queries), QUERIES_PER_SCAN):
            chunk = queries[start : start + QUERIES_PER_SCAN].astype(float)
            estimates = chunk @ centers.T
            errors = np.abs(chunk) @ radii.T
            for i, (estimate, error) in enumerate(zip(estimates, errors), start):
                estimate[self.ids == query_ids[i]] = -np.inf
                hit_ids, scores = self._refine(
                    queries[i], estimate - error, estimate + error, k
                )
                hits.append([np.full(len(hit_ids), i), hit_ids, scores])
        return np.concatenate(hits, axis=1)

    def _refine(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        kth = -min(k, len(lower))
        candidates = np.flatnonzero(
            (upper >= np.partition(lower, kth)[kth]) & (upper > -np.inf)
        )
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = self.ids[:0]
        scores = np.empty(0, np.int64)
        chunk_size = 2 * k
        while candidates.size and (
            len(scores) < k or upper[candidates[0]] >= scores[-1]
        ):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 2 * chunk_size
            ids = np.append(ids, self.ids[chunk])
            scores = np.append(scores, self.exact[chunk] @ query)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    renamed = df.toDF("id", "vector")
    typed = renamed.select(col("id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, value: total + F.pow(value, 2)
    )
    is_valid = (
        col("id").isNotNull()
        & (size("vector") > 0)
        & (squared_norm < MAX_SQUARED_LENGTH)
    )
    counts = typed.filter(is_valid).groupBy("id", "vector").count()
    return counts.withColumn("dimensions", size("vector"))


def _compute_shard_counts(
    df: DataFrame, weight: Column, shard_size: int, output_col: str
) -> DataFrame:
    """Return how many shards of about ``shard_size`` components each vector dimension needs."""
    num_shards = ceil(F.sum(weight * col("dimensions")) / shard_size)
    return df.groupBy("dimensions").agg(num_shards.alias(output_col))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))
