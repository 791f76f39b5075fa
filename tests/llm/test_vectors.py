"""Test vector search and deduplication against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tarmac.llm import embedding_dedup, graph
from tarmac.llm.embedding_dedup import SearchParams, link_near_duplicates
from tarmac.llm.search import ApproximationFile, top_inner_products
from tarmac.llm.vectors import quantize
from tarmac.sources.records import from_records
from tests.llm.corpus import components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_vectors(rng, count=500, dimensions=32):
    """Generate random vectors, neighbors near the similarity threshold, and one dense cluster."""
    base_vectors = unit(rng.normal(size=(count, dimensions)))
    neighbors = base_vectors[:100] + rng.uniform(0.1, 0.5, (100, 1)) * unit(
        rng.normal(size=(100, dimensions))
    )
    dense_cluster = base_vectors[-1] + 0.1 * unit(rng.normal(size=(300, dimensions)))
    return np.vstack([base_vectors, neighbors, dense_cluster]).astype(np.float32)


def test_near_duplicates_are_found_across_overlapping_shards(spark):
    points = generate_clustered_vectors(np.random.default_rng(1))
    labels = [2 if i in (0, 1, 2) else 1 for i in range(len(points))]
    embeddings_df = from_records(
        spark, zip(range(len(points)), points.tolist(), labels), EMBEDDINGS_SCHEMA
    )
    result = (
        link_near_duplicates(embeddings_df, effort=SearchParams(shard_members=100))
        .orderBy("vec_id")
        .collect()
    )

    normalized = unit(points.astype(float))
    adjacency = (normalized @ normalized.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    expected_links = adjacency.sum(axis=1)
    actual_links = np.array([row.n_links for row in result])
    recall = np.mean(
        actual_links[expected_links > 0] / expected_links[expected_links > 0]
    )
    assert np.all(actual_links <= expected_links)
    assert recall >= 0.97
    assert result[0].recall == pytest.approx(recall)
    roots = components(len(points), zip(*np.nonzero(adjacency)))
    assert all(roots[row.component_id] == roots[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == root for row, root in zip(result, roots)]) >= 0.99
    )


def test_cluster_spanning_many_shards_forms_one_component(spark):
    rng = np.random.default_rng(5)
    points = np.ones(32) + rng.uniform(0, 1, (600, 1)) ** 4 * rng.normal(
        0, 0.1, (600, 32)
    )
    embeddings_df = from_records(
        spark, [(*row, 1) for row in enumerate(points.tolist())], EMBEDDINGS_SCHEMA
    )
    result = link_near_duplicates(
        embeddings_df, effort=SearchParams(shard_members=100)
    ).collect()
    assert {row.component_id for row in result} == {0}
    assert 595 <= np.mean([row.n_links for row in result]) <= 599


def test_shard_searched_in_multiple_slices_counts_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_SLICE", 16)
    points = np.ones(32) + np.random.default_rng(6).normal(0, 0.05, (90, 32))
    embeddings_df = from_records(
        spark, [(*row, 1) for row in enumerate(points.tolist())], EMBEDDINGS_SCHEMA
    )
    result = link_near_duplicates(embeddings_df).collect()
    assert {(row.n_links, row.component_id) for row in result} == {(89, 0)}


def test_double_vectors_preserve_precision_and_range(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    pairs = [
        ([1.0, 0.0], make_unit_vector(0.93 + 1e-12)),
        ([1.0, 0.0], make_unit_vector(0.93 - 1e-12)),
        ([1e300, 1e300], [1e-320, 1e-320]),
    ]
    rows = [
        (2 * n + side, pair[side], n) for n, pair in enumerate(pairs) for side in (0, 1)
    ]
    embeddings_df = from_records(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    result = link_near_duplicates(embeddings_df).orderBy("vec_id").collect()
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 4]


def test_edge_case_vectors_get_expected_links(spark):
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*INVALID_EMBEDDINGS, [0.0, 0.0]] * 2)
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (21, [3e38, 1e30], 1),
        (21, [1.0, -0.0], 1),
        (None, [2.0, 0.0], 1),
    ]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    embeddings_df = from_records(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {"key": lit(1), "n_links": lit("")}
    )
    result = link_near_duplicates(embeddings_df).select(
        "vec_id", "n_links", "component_id", "key"
    )
    singleton_rows = [(vec_id, 0, vec_id, 1) for vec_id in (*range(12), 30, 31, 32)]
    linked_rows = [(vec_id, 3, 20, 1) for vec_id in (20, 21, 21, None)]
    assert Counter(map(tuple, result.collect())) == Counter(
        singleton_rows + linked_rows
    )


def test_greedy_search_escapes_dense_cluster_around_medoid():
    points = unit(
        np.random.default_rng(2).permutation(
            generate_clustered_vectors(np.random.default_rng(2))
        )
    )
    entry_points = graph.find_medoids(points, 8)
    adjacency_lists = graph.build(points, entry_points, degree=16, beam=24)
    start_nodes = np.tile(entry_points, (len(points), 1))
    nearest = graph.greedy_search(
        points, adjacency_lists, points, start_nodes, beam=24
    )[:, 0]
    assert np.mean(np.sum(points * points[nearest], axis=1) > 0.93) > 0.97


def find_top_k_brute_force(query_id, query, rows, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id and len(vector) == len(query)
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    ]


def test_top_k_matches_brute_force_across_files_and_batches(spark):
    points = np.random.default_rng(3).normal(0, 0.03, (300, 6)).astype(np.float32)
    points[100:200] = points[100]
    valid_rows = [
        *enumerate(points.tolist()),
        (40, points[40].tolist()),
        (400, [1.0]),
        (401, [-0.01]),
    ]
    invalid_rows = [
        (500 + 20 * i, vector)
        for i, vector in enumerate([*INVALID_EMBEDDINGS, [1e30], [1e10]])
    ]
    embeddings_df = from_records(
        spark,
        [(*row, 0) for row in [*valid_rows, *invalid_rows, (None, [1.0])]],
        EMBEDDINGS_SCHEMA,
    )
    quantized_df = embeddings_df.select(
        col("vec_id").alias("count"), quantize(col("embedding"), 64).alias("id")
    )
    top_k_df = top_inner_products(
        quantized_df.filter("count % 20 = 0"), quantized_df, 7, 2, 500, 40
    )

    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    queries = {vec_id: vector for vec_id, vector in quantized_rows if vec_id % 20 == 0}
    expected = [
        hit
        for query in queries.items()
        for hit in find_top_k_brute_force(*query, quantized_rows, 7)
    ]
    assert sorted(map(tuple, top_k_df.collect())) == sorted(expected)


@pytest.mark.parametrize("magnitude", [3, 100, 10**9])
def test_score_bounds_never_prune_true_top_k_hits(magnitude):
    vectors = np.random.default_rng(4).integers(-magnitude, magnitude, (400, 8))
    ids = np.arange(400)
    index = ApproximationFile.from_bytes(
        ApproximationFile.build(ids, vectors, 4).to_bytes()
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        hit for row in rows[:20] for hit in find_top_k_brute_force(*row, rows, 5)
    ]
    assert index.search(ids[:20], vectors[:20], 5).T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_empty_tables_produce_empty_results(spark):
    empty_df = from_records(spark, [], EMBEDDINGS_SCHEMA)
    quantized_df = empty_df.select("vec_id", quantize(col("embedding"), 64))
    assert top_inner_products(quantized_df, quantized_df, 3).isEmpty()
    assert link_near_duplicates(empty_df).isEmpty()
