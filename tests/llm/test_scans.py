"""Test secret and license scanning. All credentials in this module are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, inline, lit

from tarmac.llm import license_rules
from tarmac.llm.licenses import scan_licenses
from tarmac.llm.secrets import redact, scan_secrets
from tests.llm.corpus import documents

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "MADEUP01" * 2
HEX_KEY = "0123456789abcdef" * 2
OPAQUE_KEY = "Made_up1" * 3
TEXT_FRAGMENTS = (
    "Token",
    "apiKEY",
    "paſſwd",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "😀",
    "é",
    "abc1234",
    "AKIA",
)

BSD_LICENSE_TEXT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and
 * binary forms are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may endorse products derived from this software
 * without specific prior written permission."""
MIT_GRANT_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_NOTICE_CLAUSE = "This permission notice shall be included in all copies. "
LICENSE_CASES = {
    BSD_LICENSE_TEXT: (["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    BSD_LICENSE_TEXT
    + BSD_ENDORSEMENT_CLAUSE: (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    MIT_GRANT_CLAUSE + "So it is. " * 3 + MIT_NOTICE_CLAUSE: (["MIT"], "permissive"),
    MIT_GRANT_CLAUSE + "So it is. " * 4 + MIT_NOTICE_CLAUSE: ([], "none"),
    MIT_NOTICE_CLAUSE + MIT_GRANT_CLAUSE: ([], "none"),
    "menu | home\nLICENCED under the Apache Licence, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "It is not licensed under the MIT License. They studied at MIT.": ([], "none"),
    "Filler. " * 50_000
    + "All rights reserved": (["All-Rights-Reserved"], "proprietary"),
    "": ([], "none"),
    None: ([], "none"),
}


def find_high_confidence_spans(text):
    rules = (
        (
            "assign",
            re.compile(SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
            2,
            8,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows):
    docs_df = documents(spark, rows).withColumns(
        {"secrets": lit(1), "key": lit("mine")}
    )
    return scan_secrets(docs_df, owner="source", repository="doc_id")


def test_secret_spans_match_regex_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = (*TEXT_FRAGMENTS, ACCESS_KEY, ACCESS_KEY[:15], HEX_KEY, HEX_KEY[:31])
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = [
        *enumerate([*texts, None, "", f"😀 token={HEX_KEY} " * 3000]),
        (0, texts[0]),
        (None, HEX_KEY),
    ]
    result = run_secret_scan(spark, rows).collect()
    assert len(result) == len(rows)
    for row in result:
        actual = [finding[:3] for finding in row.secrets if finding.kind != "opaque"]
        assert (actual, row.key) == (find_high_confidence_spans(row.text), "mine")


def test_only_secrets_shared_by_many_owners_are_treated_as_examples(spark):
    owners = ["a", "b", "c", "d", None]
    rows = [(n, f"{n} {ACCESS_KEY} {OPAQUE_KEY}", owners[n % 5]) for n in range(10)]
    rows += [(n, f"{HEX_KEY} x{OPAQUE_KEY}", "a") for n in (*range(10, 40), 10)]
    findings_df = (
        run_secret_scan(spark, rows)
        .select(inline("secrets"))
        .drop("start", "end")
        .distinct()
    )
    assert sorted(map(tuple, findings_df.collect())) == [
        (kind, hashlib.sha256(value.encode()).hexdigest(), *counts)
        for kind, value, *counts in [
            ("access", ACCESS_KEY, 5, 10, False),
            ("hex", HEX_KEY, 1, 30, True),
            ("opaque", f"x{OPAQUE_KEY}", 1, 30, True),
        ]
    ]


def test_redact_merges_overlapping_findings(spark):
    expected_by_text = {
        f'😀 token = "{HEX_KEY}-x" and {ACCESS_KEY}': '😀 #" and #',
        f"{HEX_KEY} é": "# é",
        "clean": "clean",
        None: None,
    }
    redacted_df = run_secret_scan(spark, enumerate(expected_by_text)).select(
        "text", redact(col("text"), col("secrets"), "#")
    )
    assert dict(redacted_df.collect()) == expected_by_text


def test_licenses_are_detected_by_ordered_sentence_matches(spark):
    docs_df = documents(
        spark, [(None, text) for text in [*LICENSE_CASES, BSD_LICENSE_TEXT]]
    )
    result = scan_licenses(
        docs_df.withColumns({"licenses": lit(1), "_matched": lit("mine")})
    ).collect()
    assert {
        row.text: (row.licenses, row.license_category) for row in result
    } == LICENSE_CASES
    assert [row["_matched"] for row in result] == ["mine"] * (len(LICENSE_CASES) + 1)


def test_every_rule_has_known_sentences_and_one_category():
    categorized = [
        name for names in license_rules.CATEGORIES.values() for name in names
    ]
    assert sorted(categorized) == sorted({rule.license for rule in license_rules.RULES})
    used_sentences = {
        sentence for rule in license_rules.RULES for sentence in rule.sentences
    }
    assert used_sentences == set(license_rules.SENTENCE_PATTERNS)
    for pattern in license_rules.SENTENCE_PATTERNS.values():
        assert any(keyword in pattern for keyword in license_rules.KEYWORDS)


@pytest.mark.parametrize(
    "scan", [scan_licenses, lambda docs_df: scan_secrets(docs_df, "source", "doc_id")]
)
def test_empty_table_has_no_findings(spark, scan):
    assert scan(documents(spark, [])).isEmpty()
