"""Test byte- and word-level substring deduplication against brute-force window counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tarmac.llm.arrays import lengths_to_offsets
from tarmac.llm.repeats import TaskLimits
from tarmac.llm.substring_dedup import ReferenceIndex, remove_repeated_words
from tarmac.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import documents, make_near_duplicate, generate_words, tokenize

DEDUP_METHODS = {
    "bytes": (remove_repeated_bytes, 400, lambda text: (text or "").encode(), bytes),
    "words": (remove_repeated_words, 35, lambda text: tuple(tokenize(text)), " ".join),
}


def make_edge_case_corpus():
    rng = random.Random(1)
    base_doc = generate_words(rng, 600)
    passage = generate_words(rng, 90)
    short_passage = generate_words(rng, 40)
    texts = [
        " ".join(make_near_duplicate(rng, base_doc, edits))
        for edits in (0, 0, 1, 3, 8, 20)
    ]
    texts += [
        " ".join(generate_words(rng, n) + passage + generate_words(rng, 60 - n))
        for n in range(0, 60, 6)
    ]
    texts += [
        " ".join(generate_words(rng, 50) + short_passage[:30] + generate_words(rng, 50))
        for _ in range(8)
    ]
    texts += [
        "\t\n".join(base_doc[:80]),
        " ".join(base_doc[:80]).upper(),
        " ".join(base_doc[:80]),
    ]
    texts += [
        " ".join(generate_words(rng, 70) * 2),
        " ".join(generate_words(rng, 40_000) + base_doc[100:300]),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "c" * 399,
        "c" * 399,
        "x " * 35,
        "y " * 36,
        "so la " * 3000,
    ]
    # A passage split across two consecutive documents must not match the intact passage.
    split_passage = generate_words(rng, 60)
    texts += [
        " ".join(split_passage),
        " ".join(split_passage[:30]) + " ",
        " ".join(split_passage[30:]),
        None,
        "",
        " \n ",
    ]
    duplicate_text = " ".join(generate_words(rng, 80))
    return [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (None, texts[4][:900]),
        (0, "same id"),
    ]


def remove_repeats_brute_force(rows, window, encode, assemble):
    texts = [encode(text) for _, text in rows]
    starts_by_doc = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        text[i : i + window]
        for text, starts in zip(texts, starts_by_doc)
        for i in starts
    )
    for (doc_id, _), text, starts in zip(rows, texts, starts_by_doc):
        repeat_mask = np.zeros(len(text), bool)
        for i in starts:
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        ]
        deduped = assemble(
            symbol for symbol, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), deduped


@pytest.mark.parametrize(
    "limits", [TaskLimits(), TaskLimits(60_000, 4)], ids=["roomy", "crowded"]
)
@pytest.mark.parametrize("unit", DEDUP_METHODS)
def test_repeated_window_removal_matches_brute_force(spark, unit, limits):
    deduplicate, window, encode, assemble = DEDUP_METHODS[unit]
    rows = make_edge_case_corpus()
    colliding_cols = dict.fromkeys(
        ("kept", "key", "spans", "_found", "_own_key"), lit("mine")
    )
    result = deduplicate(
        documents(spark, rows).withColumns(colliding_cols), window, limits=limits
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept) for row in result
    )
    assert actual == Counter(remove_repeats_brute_force(rows, window, encode, assemble))
    assert {(row.key, row.spans, row["_found"], row["_own_key"]) for row in result} == {
        ("mine",) * 4
    }


@pytest.mark.parametrize("unit", DEDUP_METHODS)
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_has_no_removed_spans(spark, unit, rows):
    result = DEDUP_METHODS[unit][0](documents(spark, rows)).collect()
    assert [(row.removed, len(row.kept)) for row in result] == [([], 0)] * len(rows)


def test_task_retry_does_not_create_false_duplicates(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone")

    docs_df = documents(spark, [(1, "a b c d"), (2, "b c d e"), (3, "x y z")])
    result = remove_repeated_words(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema), window=3
    )
    assert dict(result.select("doc_id", "kept").collect()) == {
        1: "a",
        2: "e",
        3: "x y z",
    }


def common_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(map(len, (left, right))),
    )


@settings(deadline=None, max_examples=60)
@given(st.text("ab", min_size=2, max_size=12), st.sampled_from([61, 2**31 - 1]))
def test_sort_suffixes_handles_hash_collisions_from_small_modulus(text, prime):
    data = np.frombuffer(text.encode(), np.uint8)
    length = len(text)
    suffix_array = sort_suffixes(
        data, np.arange(length), np.full(length, length), np.array([0, length]), prime
    )
    suffixes = [text[start:] for start in suffix_array.order]
    assert suffixes == sorted(suffixes)
    assert list(suffix_array.common) == [
        -1,
        *map(common_length, suffixes, suffixes[1:]),
    ]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=4
    )
)
def test_reference_index_finds_longest_match_excluding_self(passages):
    codes = np.unique(np.concatenate(passages), return_inverse=True)[1]
    index = ReferenceIndex(codes, lengths_to_offsets(list(map(len, passages))))
    suffixes = {
        start + offset: passage[offset:]
        for start, passage in zip(index.starts, passages)
        for offset in range(len(passage))
    }
    expected = [
        max(
            (
                common_length(suffix, other)
                for other_pos, other in suffixes.items()
                if other_pos != pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    ]
    assert list(index.longest_match(np.array(list(suffixes)))) == expected
