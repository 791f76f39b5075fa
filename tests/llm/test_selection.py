"""Test importance resampling, source mixing and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, count_if, lit, signum

from tarmac.llm import queries
from tarmac.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tarmac.llm.packing import pack_best_fit, pack_sequences, pack_texts, training_costs
from tarmac.llm.quality import importance_resample
from tarmac.llm.thresholds import KEY_BITS, budget_thresholds
from tarmac.sources.records import from_records
from tarmac.sources.scratch import workspace
from tests.llm.corpus import documents, tokenize

SIZED_DOCS_SCHEMA = "doc_id long, text string, source string, size long"


def test_quality_filter_separates_held_out_documents_by_label(spark, supplied_data):
    docs_df, labels_df = (
        queries.read(spark, supplied_data, name) for name in ("documents", "labels")
    )
    sampled_df = queries.with_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = sampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99
    assert retention_rates[0] <= 0.1


def test_resampling_with_few_examples_keeps_all_high_quality_documents(
    spark, supplied_data
):
    docs_df, labels_df = (
        queries.read(spark, supplied_data, name) for name in ("documents", "labels")
    )
    high_quality_df = labels_df.filter("quality = 1").select("doc_id")
    sampled_df = importance_resample(docs_df, high_quality_df, max_examples=3)
    assert sampled_df.join(high_quality_df, "doc_id").filter("not kept").isEmpty()


def test_samples_exactly_k_documents_in_proportion_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'liked', 'other') AS text"
    )
    target_df = docs_df.filter("doc_id % 2 = 0 or doc_id % 4 = 1").select("doc_id")
    counts_df = (
        importance_resample(docs_df, target_df, keep=2000)
        .groupBy("log_weight")
        .agg(count_if("kept"))
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = sorted(
        counts_df.collect()
    )
    assert low_count + high_count == 2000
    assert high_count / low_count == pytest.approx(
        2.718 ** (high_log_weight - low_log_weight), rel=0.15
    )


@pytest.mark.parametrize(
    "examples", [[], [(1,), (1,), (None,)]], ids=["none", "repeated"]
)
def test_edge_case_documents_get_expected_weights(spark, examples):
    rows = [
        (1, "so it goes on " * 400),
        (2, None),
        (3, ""),
        (None, " "),
        (4, "!! " * 2_000_000),
    ]
    docs_df = documents(spark, [*rows, rows[0]]).withColumns(
        {"kept": lit("x"), "_weight": lit(7)}
    )
    result = importance_resample(docs_df, from_records(spark, examples, "id long"))
    actual = result.select("doc_id", signum("log_weight"), "kept", "_weight").collect()
    sign = bool(examples)
    neutral_rows = [(doc_id, 0, True, 7) for doc_id in (2, 3, None)]
    assert Counter(actual) == Counter(
        [*neutral_rows, *[(1, sign, True, 7)] * 2, (4, -sign, not sign, 7)]
    )


def test_budget_thresholds_match_sort_based_reference(spark):
    rng = random.Random(1)
    keys = [rng.getrandbits(KEY_BITS) for _ in range(2000)] + [
        0,
        1,
        2,
        2,
        2**KEY_BITS - 1,
    ]
    rows = [(group, key, rng.randint(1, 9)) for key in keys for group in "ab"]
    budgets = [(group, budget) for group in "ab" for budget in (1, 12, 500, 5000, 9000)]
    with workspace(spark, "test") as store:
        amounts_df = store(
            from_records(spark, rows, "group string, key long, amount long")
        )
        budgets_df = from_records(spark, budgets, "group string, budget long")
        actual = budget_thresholds(amounts_df, budgets_df, store).collect()
    assert len(actual) == len(budgets)
    for group, budget, threshold in actual:
        amounts = Counter()
        for _, key, amount in sorted(row for row in rows if row[0] == group):
            amounts[key] += amount
        min_error = min(
            abs(total - budget) for total in accumulate(amounts.values(), initial=0)
        )
        assert (
            abs(sum(amounts[key] for key in amounts if key < threshold) - budget)
            == min_error
        )


def test_sources_reach_capped_targets_and_smaller_mix_is_subset(spark):
    counts = {"B": 100, "a": 600, "é": 200, None: 100}
    rows = [
        (n, source, source, 10)
        for source, count in counts.items()
        for n in range(count)
    ]
    docs_df = from_records(
        spark,
        [*rows, (None, None, "a", None), (None, None, "a", -3)],
        SIZED_DOCS_SCHEMA,
    )
    docs_df = docs_df.withColumns({"target": lit("x"), "key": lit("mine")})
    large_df, small_df = (
        mix_sources(docs_df, col("size"), cyclic_weights([3, 1, 2]), budget_ratio, 2)
        for budget_ratio in (1.5, 0.45)
    )

    for mixed_df, targets in (large_df, [2000, 7000, 4000, 2000]), (
        small_df,
        [1500, 500, 1000, 1500],
    ):
        totals_df = (
            explode_copies(mixed_df)
            .groupBy("source", "source_size", "target", "key")
            .sum("size")
        )
        assert set(totals_df.collect()) == {
            (
                source,
                10 * counts[source],
                target,
                "mine",
                target,
            )
            for source, target in zip(counts, targets)
        }
    large_copies, small_copies = (
        [row.copies for row in df.orderBy("source", "doc_id").collect()]
        for df in (large_df, small_df)
    )
    assert len(large_copies) == len(rows) + 2
    assert all(
        n_small <= n_large <= 2 for n_small, n_large in zip(small_copies, large_copies)
    )


def test_packing_places_each_token_once_with_little_padding(spark):
    rng = random.Random(2)
    sizes = [(n, int(rng.lognormvariate(4, 1)) + 1) for n in range(3000)]
    sizes += [
        (1, 50_000),
        (None, 512),
        (None, 512),
        *[(7, 9)] * 1500,
        (8, 0),
        (9, None),
    ]
    docs_df = from_records(
        spark, [(doc_id, None, None, size) for doc_id, size in sizes], SIZED_DOCS_SCHEMA
    )
    costs = training_costs([64, 128, 256, 512], overhead=4, width=256)
    chunks, repartitioned_chunks = (
        pack_sequences(
            df.withColumn("copy", lit("x")), col("size"), costs, group_pieces=1000
        ).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert Counter(chunks) == Counter(repartitioned_chunks)

    sequences = defaultdict(list)
    packed_tokens = Counter()
    expected_tokens = Counter()
    for chunk in chunks:
        sequences[chunk.sequence_id].append(chunk)
        packed_tokens[chunk.doc_id] += chunk.length
    for doc_id, size in sizes:
        expected_tokens[doc_id] += size or 0
    assert packed_tokens == expected_tokens
    assert sorted(chunk.doc_id for chunk in sequences.pop(None)) == [8, 9]
    for sequence in sequences.values():
        sequence.sort(key=lambda chunk: chunk.offset)
        *offsets, n_tokens = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets
        assert {chunk.capacity for chunk in sequence} == {
            min(size for size in costs if size >= n_tokens)
        }
    assert packed_tokens.total() >= 0.99 * sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_packed_chunks_reconstruct_original_texts(spark):
    long_text = " \n" + "é\tb  c\n" * 9
    rows = [
        (1, long_text),
        (2, "a b c d e f g h"),
        (3, "same id"),
        (3, "other text"),
        (None, "x"),
        (4, None),
    ]
    sequences = pack_texts(documents(spark, rows), {4: 5, 8: 9}).collect()
    assert all(
        len(tokenize(" ".join(row.texts))) == row.n_words <= row.capacity
        for row in sequences
    )
    chunks = [
        chunk for row in sequences for chunk in zip(row.doc_ids, row.starts, row.texts)
    ]
    assert (
        "".join(text for *_, text in sorted(chunk for chunk in chunks if chunk[0] == 1))
        == long_text
    )
    assert Counter(
        (doc_id, text) for doc_id, _, text in chunks if doc_id != 1
    ) == Counter(rows[1:-1])


def test_best_fit_chooses_cheapest_capacity_and_tightest_fit():
    assert pack_best_fit([6, 5, 3, 2, 1], {4: 5, 8: 9, 16: 30}) == (
        [0, 1, 1, 0, 2],
        [0, 0, 5, 6, 0],
        [8, 8, 4],
    )
    assert pack_best_fit([6, 5, 3, 2, 1], {4: 5, 8: 9, 16: 12})[2] == [16, 4]


@given(st.lists(st.integers(1, 16), max_size=40))
def test_no_sequence_exceeds_capacity(lengths):
    lengths.sort(reverse=True)
    seq_ids, offsets, capacities = pack_best_fit(lengths, {4: 5, 8: 9, 16: 19})
    assert all(
        offset + size <= capacities[seq_id]
        for seq_id, offset, size in zip(seq_ids, offsets, lengths)
    )


def test_empty_tables_produce_empty_results(spark):
    empty_df = from_records(spark, [], SIZED_DOCS_SCHEMA)
    assert importance_resample(empty_df, empty_df.select("doc_id")).isEmpty()
    assert mix_sources(empty_df, col("size"), cyclic_weights([1]), 1.5, 2).isEmpty()
    assert pack_sequences(empty_df, col("size"), {8: 1}).isEmpty()
