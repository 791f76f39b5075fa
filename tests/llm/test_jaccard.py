"""Test that the Jaccard join matches a brute-force comparison for any region partitioning."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tarmac.llm import jaccard, regions
from tarmac.llm.arrays import lengths_to_offsets
from tarmac.llm.components import connected_components
from tarmac.llm.jaccard import drop_near_duplicates, jaccard_join
from tarmac.sources.records import from_records
from tarmac.sources.scratch import workspace
from tests.llm.corpus import (
    components,
    documents,
    make_near_duplicate,
    generate_words,
    tokenize,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_edge_case_corpus():
    rng = random.Random(2)
    base_doc = generate_words(rng, 150)
    sliding_doc = generate_words(rng, 500)
    footer = generate_words(rng, 40)
    long_doc = generate_words(rng, 30_000)
    texts = [make_near_duplicate(rng, base_doc, rng.randint(0, 7)) for _ in range(70)]
    texts += [sliding_doc[start : start + 100] for start in range(0, 400, 9)]
    texts += [generate_words(rng, rng.randint(1, 30)) + footer for _ in range(20)]
    texts += [long_doc, make_near_duplicate(rng, long_doc, 50), long_doc[:1000]]
    # Sharing 3 of 4 shingles is exactly at the similarity threshold; 2 of 3 is below it.
    texts += [list("abcdefgh"), list("abcdefg"), list("stuvwxy"), list("stuvwx")]
    texts = [
        *map(" ".join, texts),
        "Two  Words",
        "two\nwords",
        "two",
        "É",
        "é",
        None,
        "",
        " ",
        " ",
    ]
    return [
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (None, texts[0]),
        (None, "alone"),
    ]


def shingles(text):
    words = tokenize((text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 4 * len(a & b) >= 3 * (len(a) + len(b) - len(a & b))
    ]


def brute_force_clusters(rows):
    sets = [shingles(text) for _, text in rows]
    pairs = find_similar_pairs(sets)
    roots = components(len(rows), pairs)
    degree = Counter(node for pair in pairs for node in pair)
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            row[0]
            for row, root in zip(rows, roots)
            if root == roots[i] and row[0] is not None
        ]
        yield doc_id, len(sets[i]), degree[i], min(ids, default=None)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 150_000, "region_bytes": 16_000}],
    ids=["roomy", "tight"],
)
def test_links_and_components_match_brute_force(spark, sizes):
    rows = make_edge_case_corpus()
    colliding_cols = dict.fromkeys(
        ("n_links", "key", "size", "least", "root"), lit("mine")
    )
    result = jaccard_join(
        documents(spark, rows).withColumns(colliding_cols), **sizes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_shingles, row.n_links, row.component_id) for row in result
    )
    assert actual == Counter(brute_force_clusters(rows))
    assert {(row.key, row.size, row.least, row.root) for row in result} == {
        ("mine",) * 4
    }


def test_large_cluster_of_short_texts_is_split_and_matches_brute_force(
    spark, monkeypatch
):
    rng = random.Random(5)
    base_doc = generate_words(rng, 80)
    rows = [
        (n, " ".join(make_near_duplicate(rng, base_doc, rng.randint(1, 3))))
        for n in range(300)
    ]
    original_in_buckets = jaccard.in_buckets
    region_sizes = []

    def record_region_sizes(members_df, *args):
        region_sizes.extend(
            size for _, size in members_df.groupBy("region").count().collect()
        )
        return original_in_buckets(members_df, *args)

    monkeypatch.setattr(jaccard, "REGION_SETS", 64)
    monkeypatch.setattr(jaccard, "in_buckets", record_region_sizes)
    result = jaccard_join(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_shingles, row.n_links, row.component_id) for row in result
    )
    assert actual == Counter(brute_force_clusters(rows))
    # Sets are hash-partitioned, so a tile can somewhat exceed the size limit.
    assert max(region_sizes) <= 96


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = " ".join(generate_words(random.Random(3), 100))
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (2, f"{text} fin"),
        (None, text),
    ]
    rows += [(None, "no id"), (None, "no id"), (7, None), (8, None), (9, "its own")]
    deduped_df = drop_near_duplicates(
        documents(spark, rows).withColumn("_group", lit(1))
    )
    expected = [
        (2, f"{text} end"),
        (None, "no id"),
        (7, None),
        (8, None),
        (9, "its own"),
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter(expected)
    assert deduped_df.columns[-1] == "_group"


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_empty_corpus_has_no_links(spark, rows):
    result = jaccard_join(documents(spark, rows)).select(
        "n_shingles", "n_links", "component_id"
    )
    assert list(map(tuple, result.collect())) == [(0, 0, 1)] * len(rows)


def join_single_region(sets):
    sizes = np.array(list(map(len, sets)))
    values = np.concatenate(list(map(sorted, sets)))
    ones = np.ones_like(sizes)
    table = regions.Sets(
        np.arange(len(sets)), ones, sizes, 0 * ones, values, lengths_to_offsets(sizes)
    ).table()
    table = table.append_column("region", pa.repeat("all", len(sets)))
    table = table.append_column(
        "earlier", pa.array([[]] * len(sets), pa.list_(pa.int64()))
    )
    return regions.join_regions(table, Fraction(3, 4), depth=0).to_pydict()


@pytest.mark.parametrize("seed", range(4))
def test_partitioning_near_duplicate_cluster_keeps_work_bounded(seed):
    rng = random.Random(seed)
    base_doc = generate_words(rng, 150)
    cluster = [
        shingles(" ".join(make_near_duplicate(rng, base_doc, rng.randint(1, 12))))
        for _ in range(600)
    ]
    with mock.patch.object(regions, "overlaps", wraps=regions.overlaps) as overlaps_spy:
        join_single_region([set(map(hash, shingle_set)) for shingle_set in cluster])
    n_processed = sum(
        len(sets.node) for call in overlaps_spy.call_args_list for sets in call.args
    )
    assert n_processed <= 20 * len(cluster)


@pytest.mark.parametrize("seed", range(8))
def test_cells_and_windows_count_each_link_once(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(20 * (seed + 1)) for _ in range(300)]
    sets = [
        set(rng.sample(range(start, start + 44), rng.randint(36, 44)))
        for start in starts
    ]
    joined = join_single_region(sets)
    pairs = find_similar_pairs(sets)
    roots = components(300, pairs)
    assert dict(zip(joined["node"], joined["n_links"])) == Counter(np.ravel(pairs))
    assert joined["root"] == [roots[node] for node in joined["node"]]


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(4)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 71),
        (80, 80),
    ]
    with workspace(spark, "test") as store:
        roots_df = connected_components(
            from_records(spark, edges, "a long, b long"), store, 40
        )
        roots = sorted(map(tuple, roots_df.collect()))
    assert roots == [
        pair for pair in enumerate(components(200, edges)) if pair[0] != pair[1]
    ]
