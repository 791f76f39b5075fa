"""Synthetic test corpora and shared brute-force reference helpers."""

import random
import re

from tarmac.sources.records import from_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ta", "ün", "vo", "字", "ze")


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words, some of which contain multi-byte characters."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_near_duplicate(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a near-duplicate in which each edit replaces a word with zero to two random words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_words(rng, rng.randint(0, 2))
    return words


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return from_records(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def components(num_nodes, edges):
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
