"""Test the license scan against a brute-force reference that applies every rule to every text."""

import random
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from mainstreet.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from mainstreet.llm.licenses import scan_licenses
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_documents, generate_prose

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "Distributed under the GNU Lesser General Public License v2.1.": ["lgpl-2.1"],
    "This is under the GNU General\nPublic License, version 3.": ["gpl-3.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Dual: MIT License or the BSD 3-Clause licence": ["mit", "bsd-3-clause"],
    "Redistribution and use in source and binary forms, with or without modification": [
        "bsd"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Apache-Hubschrauber; permit licenses": [],
    "MİT license, acc by, ©cc by": [],
}


def compute_expected(text: str | None) -> dict:
    lowered = (text or "").encode().lower()
    words = [word.decode() for word in re.findall(rb"[0-9a-z\x80-\xff]+", lowered)]
    normalized = " ".join(words)
    base_matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    rule_matches = [
        (
            set(
                range(
                    normalized[: match.start()].count(" "),
                    normalized[: match.end()].count(" ") + 1,
                )
            ),
            rule_idx,
        )
        for rule_idx, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]
    detections = sorted(
        (min(span), max(span) + 1, RULES[rule_idx].label, RULES[rule_idx].confidence)
        for span, rule_idx in rule_matches
        if not any(
            other_span > span
            or (other_span & span and not other_span < span and other_idx < rule_idx)
            for other_span, other_idx in rule_matches
        )
    )
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": min(base_matches, default=[None])[0],
        "last_word": max(base_matches, default=[None])[0],
        "base_labels": sorted({label for _, label in base_matches}),
        "labels": sorted(
            {label for _, label in base_matches} | {match[2] for match in detections}
        ),
        "score": max((match[3] for match in detections), default=0.0),
        "detections": [
            dict(zip(("start", "end", "label", "confidence"), match, strict=True))
            for match in detections
        ],
    }


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(1)
    parts = [
        *NOTICES,
        "gnu gpl cc by cc by mit license mit",
        generate_prose(rng, 20),
        "version 2",
    ]
    texts = EDGE_CASE_TEXTS + [" ".join(rng.choices(parts, k=5)) for _ in range(150)]
    result = collect_rows(scan_licenses(make_numbered_documents(spark, texts)))
    assert len(result) == len(texts)
    for row in result:
        assert row == {"doc_id": row["doc_id"], "text": row["text"]} | compute_expected(
            row["text"]
        )


def test_assigns_most_specific_label(spark):
    result = scan_licenses(make_numbered_documents(spark, list(NOTICES))).select(
        "text", "detections.label"
    )
    assert dict(collect_sorted_tuples(result)) == NOTICES


def test_enclosing_match_overrides_rule_precedence(spark):
    rules = [
        LicenseRule(pattern, ("b",), pattern, 1.0)
        for pattern in ("b", "b c", "a b", "x a b c")
    ]
    result = scan_licenses(
        make_numbered_documents(spark, ["b", "a b c", "x a b c"]), rules
    )
    assert collect_sorted_tuples(result, "doc_id", "labels") == [
        (0, ["b"]),
        (1, ["b c"]),
        (2, ["x a b c"]),
    ]


def test_detects_all_notices_in_long_text(spark):
    result = scan_licenses(make_numbered_documents(spark, ["CC BY-SA, " * 100_000]))
    summary = result.selectExpr("n_base", "last_word", "size(detections)")
    assert collect_sorted_tuples(summary) == [(100_000, 299_997, 100_000)]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 200
    for rule in RULES:

        @settings(
            max_examples=12, deadline=None, database=None, phases=[Phase.generate]
        )
        @given(st.from_regex(rule.pattern, fullmatch=True), st.just(rule.keywords))
        def assert_contains_keyword(match, keywords):
            assert set(match.split(" ")) & set(keywords)

        assert_contains_keyword()
