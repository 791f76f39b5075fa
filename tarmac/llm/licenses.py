"""Detect licences by matching ordered sequences of known sentences.

Each text is split into sentences, each sentence is normalised and encoded as the IDs of the known
licence sentences it contains, and the ID sequence is matched against ordered rules. The scan is a
single projection using built-in functions, so it requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from tarmac.llm.columns import bind_once, text_or_empty, unique_column_name
from tarmac.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A single newline is not a sentence boundary, because licence texts are hard-wrapped.
SENTENCE_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"
UNKNOWN_SENTENCE = "?"
MATCHES_SCHEMA = "array<struct<name: string, license: string>>"


def scan_licenses(docs: DataFrame, text: str = "text", max_gap: int = 3) -> DataFrame:
    """Add ``licenses``, the matched ``license_rules`` and ``license_category`` to each document.

    Matching ignores case, punctuation, comment markers and line wrapping. Up to ``max_gap`` unknown
    sentences are allowed between consecutive sentences of a rule. Longer rules are applied first
    and consume their sentences, so three-clause BSD is not also reported as two-clause BSD.

    Both arrays are sorted and contain no duplicates. Text that is null, empty or has no licence
    yields empty arrays and the category ``none``. Texts are never truncated. All rows are
    preserved, including duplicates, and existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    content = text_or_empty(text)
    matches_col = unique_column_name(docs, "_matched")
    matches = when(
        _has_keyword(content), _match_rules(encode_sentences(content), max_gap)
    )
    empty_matches = array().cast(MATCHES_SCHEMA)
    licenses = array_sort(array_distinct(col(matches_col)["license"]))
    category_cases = [
        when(arrays_overlap(licenses, lit(list(category_licenses))), category)
        for category, category_licenses in CATEGORIES.items()
    ]
    output_columns = {
        "licenses": licenses,
        "license_rules": array_sort(col(matches_col)["name"]),
        "license_category": coalesce(*category_cases, lit("none")),
    }
    return (
        docs.withColumn(matches_col, coalesce(matches, empty_matches))
        .withColumns(output_columns)
        .drop(matches_col)
    )


def encode_sentences(text: Column) -> Column:
    """Encode a text's sentences in order, as ``<id>`` if known and ``?`` otherwise."""
    sentences = F.filter(
        split(text, SENTENCE_END_PATTERN), lambda segment: segment.rlike(r"\p{L}")
    )
    sentence_ids = transform(
        sentences,
        lambda sentence: when(
            _has_keyword(sentence),
            bind_once(_normalise_sentence(sentence), _match_sentence_ids),
        ),
    )
    return array_join(
        transform(sentence_ids, lambda ids: when(ids != "", ids)), "", UNKNOWN_SENTENCE
    )


def _has_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){'|'.join(KEYWORDS)}")


def _normalise_sentence(sentence: Column) -> Column:
    normalised = regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return replace(normalised, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Concatenate matching IDs in order. Lines without a full stop merge, so several may match."""
    positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b{pattern}\b")).alias("at"),
            lit(f"<{sentence_id}>").alias("id"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    matches = F.filter(array(*positions), lambda position: position["at"] > 0)
    return array_join(array_sort(matches)["id"], "")


def _match_rules(sentence_ids: Column, max_gap: int) -> Column:
    def rule_to_struct(rule: LicenseRule) -> Column:
        gap_pattern = f"[{UNKNOWN_SENTENCE}]{{0,{max_gap}}}"
        pattern = gap_pattern.join(f"<{sentence}>" for sentence in rule.sentences)
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.license).alias("license")
        )
        return struct(lit(pattern).alias("pattern"), outcome.alias("outcome"))

    def build_state(unused: Column, matched: Column) -> Column:
        return struct(unused.alias("unused"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            acc["unused"], rule["pattern"], lit(UNKNOWN_SENTENCE)
        )
        next_state = build_state(
            remaining, array_append(acc["matched"], rule["outcome"])
        )
        return when(regexp_like(acc["unused"], rule["pattern"]), next_state).otherwise(
            acc
        )

    longest_first = sorted(RULES, key=lambda rule: -len(rule.sentences))
    initial_state = build_state(sentence_ids, array().cast(MATCHES_SCHEMA))
    return aggregate(
        array(*map(rule_to_struct, longest_first)), initial_state, apply_rule
    )["matched"]
