"""Test the predefined queries on the supplied corpus and the full pipeline on synthetic data."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tarmac.llm import queries, queries_sql
from tarmac.sources.datasets import table_path
from tarmac.sources.records import from_records
from tarmac.sources.scratch import materialize
from tests.llm.corpus import documents, make_near_duplicate, generate_words, tokenize
from tests.llm.test_repeats import DEDUP_METHODS, remove_repeats_brute_force
from tests.llm.test_scans import find_high_confidence_spans
from tests.support import assert_same_table, read_table_rows


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "exact_top_k"])
def test_query_matches_reference_sql(spark, supplied_data, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(supplied_data, table)).create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, supplied_data).toArrow(), expected)


def test_suffix_dedup_matches_brute_force(spark, supplied_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(supplied_data, "documents")
    ]
    expected = []
    for doc_id, spans, deduped in remove_repeats_brute_force(
        rows, *DEDUP_METHODS["bytes"][1:]
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (doc_id, len(deduped) + n_removed, n_removed, len(spans), sha256(deduped))
        )
    assert sorted(queries.suffix_dedup(spark, supplied_data).collect()) == sorted(
        expected
    )


def test_secret_scan_counts_and_hashes_high_confidence_spans(spark, supplied_data):
    expected = []
    for row in read_table_rows(supplied_data, "documents"):
        spans = find_high_confidence_spans(row["text"])
        counts = Counter(span[0] for span in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row["doc_id"],
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized.encode()),
            )
        )
    assert sorted(
        row[:5] for row in queries.secret_scan(spark, supplied_data).collect()
    ) == sorted(expected)


def test_embedding_dedup_keeps_first_of_each_near_duplicate_pair(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(200, 64))
    rows = [
        (n, (points[n % 200] + 0.1 * (n >= 200)).tolist(), n % 2) for n in range(250)
    ]
    embeddings_df = from_records(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(table_path(str(tmp_path), "embeddings"))
    actual = sorted(queries.embedding_dedup(spark, str(tmp_path)).collect())
    assert actual == [(n, int(n % 200 < 50), n % 200, n < 200, 1.0) for n in range(250)]


@pytest.mark.parametrize(
    "query", [queries.secret_scan, queries.license_scan, queries.source_mix]
)
def test_scan_and_mix_plans_avoid_python_and_cross_joins(
    spark, supplied_data, capsys, query
):
    query(spark, supplied_data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_words(rng, 300) for _ in range(60)]
    # This is a fake password used only for testing.
    clean_texts[5].insert(9, "password=made-up-1234")
    texts = [
        *clean_texts,
        clean_texts[0],
        make_near_duplicate(rng, clean_texts[1], 2),
        ["BUY!!"] * 500,
        [],
    ]
    rows = [(n, " ".join(words), f"source {n % 3}") for n, words in enumerate(texts)]
    docs_df = documents(spark, [*rows, rows[2], (99, None, None)]).withColumn(
        "kept", lit("x")
    )
    labels_df = from_records(
        spark, [(n, 1) for n in range(0, 60, 2)], "doc_id long, quality int"
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "test")
        outputs.append(docs_df.collect())
    filtered, deduped, redacted, mixed, packed = outputs
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in outputs[:-1]
    )
    assert sorted(row.doc_id for row in filtered) == sorted([*range(62), 2, 63, 99])
    assert sorted(row.doc_id for row in deduped) == [*range(60), 63, 99]
    [redacted_row] = set(redacted) - set(deduped)
    assert (
        redacted_row.doc_id,
        tokenize(redacted_row.text)[9],
        redacted_row.n_chars,
    ) == (
        5,
        "[SECRET]",
        len(redacted_row.text),
    )
    assert Counter(row.source for row in mixed) == {
        "source 0": 40,
        "source 1": 17,
        "source 2": 33,
    }
    packed_chunks = Counter(
        chunk for row in packed for chunk in zip(row.doc_ids, row.texts)
    )
    assert packed_chunks == Counter((row.doc_id, row.text) for row in mixed)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    from_records(spark, [], "doc_id long, quality int").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
