"""Test PII pattern matching and the CRF tagger. All names and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstreet.llm import crf, pii
from mainstreet.llm.crf import Crf
from mainstreet.llm.pii_examples import generate_labelled_examples
from tests.helpers import make_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_documents, generate_prose

FRAGMENTS = [*"a@._+- (é0", "b@c.d", "1.2", "0000", "256", "4242", "+1 555"]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_labelled_examples(spark))


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_pattern_spans_match_reference(fragments):
    assert pii.find_pattern_spans("".join(fragments)) == reference_spans(
        "".join(fragments)
    )


def path_score(model: Crf, features: np.ndarray, tags: tuple) -> float:
    return (
        model.weights[features, tags].sum() + model.moves[(-1, *tags[:-1]), tags].sum()
    )


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    model = Crf(rng.normal(size=(6, 3)), rng.normal(size=(4, 3)))
    bounds = np.array([0, 3, 4, 9, 11])
    features = rng.integers(6, size=(2, 11))
    tags = rng.integers(3, size=11)
    sequences = list(map(slice, bounds, bounds[1:]))

    def score_all_paths(sequence: slice) -> dict[tuple, float]:
        paths = product(range(3), repeat=sequence.stop - sequence.start)
        return {path: path_score(model, features[:, sequence], path) for path in paths}

    def log_likelihood() -> float:
        scored = [
            (score_all_paths(sequence), tuple(tags[sequence])) for sequence in sequences
        ]
        return sum(
            scores[true_path] - np.logaddexp.reduce(list(scores.values()))
            for scores, true_path in scored
        )

    best_tags = [
        tag
        for scores in map(score_all_paths, sequences)
        for tag in max(scores, key=scores.get)
    ]
    assert model.viterbi(features, bounds).tolist() == best_tags
    baseline = log_likelihood()
    gradients = model.gradient(features, tags, bounds)
    for params, gradient in zip((model.weights, model.moves), gradients, strict=True):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    rows = collect_rows(generate_labelled_examples(spark, count=600, seed=1))
    expected = {
        (i, span["kind"], span["start"], span["end"])
        for i, row in enumerate(rows)
        for span in row["spans"]
    }
    predictions = tagger.tag([row["text"] for row in rows])
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def mask_texts(spark, tagger, texts) -> list[str]:
    masked_df = pii.mask_personal_data(
        make_numbered_documents(spark, list(texts)), tagger
    )
    return [text for _, text in collect_sorted_tuples(masked_df)]


def test_masks_pii_in_unseen_sentences(spark, tagger):
    expected_by_input = {
        "😀 mail jo.doe@example.com or use 192.0.2.7 today": "😀 mail <EMAIL> or use <IP> today",
        "paid by 4242 4242 4242 4242, thanks": "paid by <CARD>, thanks",
        "ring +1 (555) 555-0100 or 555-555-0199 soon": "ring <PHONE> or <PHONE> soon",
        "we met Mrs. Quenby Wexford at 12 Yarrow Street today": (
            "we met Mrs. <NAME> at <ADDRESS> today"
        ),
        "her number 000-12-3456 leaked": "her number <SSN> leaked",
        "order 4242424242424241 of version 3.12.1": "order 4242424242424241 of version 3.12.1",
        "at 10.0.0.1@example.com": "at <EMAIL>",
    }
    assert mask_texts(spark, tagger, expected_by_input) == list(
        expected_by_input.values()
    )


def test_masks_adjacent_values_when_pattern_matches_span_both(spark, tagger):
    values = [
        "+1 (555) 555-0100",
        "555-555-0199",
        "4242424242424242",
        "192.0.2.7",
        "000-12-3456",
    ]
    texts = [
        f"we noted {left} {right} for later"
        for left, right in product(values, repeat=2)
    ]
    for text in mask_texts(spark, tagger, texts):
        assert re.fullmatch(r"we noted( <[A-Z]+>)+ for later", text)


def test_masks_entire_value_when_pattern_matches_only_suffix(spark, tagger):
    texts = ["please write to rené.doe@example.org today"]
    assert mask_texts(spark, tagger, texts) == ["please write to <EMAIL> today"]


def test_masks_credentials_but_not_other_hex_strings(spark, tagger):
    rng = random.Random(4)
    # Randomly generated test values, not real credentials.
    hex_strings = [f"{rng.getrandbits(160):040x}" for _ in range(10)]
    secret_templates = [
        'set token = "{}" first',
        '{{"api_key": "{}"}}',
        "Authorization: Bearer {}",
    ]
    benign_templates = [
        'its checksum = "{}" matches',
        "see commit {} for that",
        "a token of thanks: {:.2}",
    ]
    texts = [
        template.format(value)
        for template in secret_templates + benign_templates
        for value in hex_strings
    ]
    expected_masked = [
        template.format("<SECRET>")
        for template in secret_templates
        for _ in hex_strings
    ]
    assert (
        mask_texts(spark, tagger, texts)
        == expected_masked + texts[len(expected_masked) :]
    )


def test_detects_pii_at_end_of_long_texts_without_false_positives(spark, tagger):
    rng = random.Random(2)
    clean_texts = EDGE_CASE_TEXTS + [generate_prose(rng, 300) for _ in range(100)]
    long_texts = ["a" * 500_000, "7" * 500_000, "1 " * 100_000 + "x"]
    long_texts.append(generate_prose(rng, 80_000).replace("\n", " "))
    texts = clean_texts + [f"{text} and jo@example.org" for text in long_texts]
    result_df = pii.find_personal_data(
        make_numbered_documents(spark, texts), tagger
    ).select("doc_id", "spans.start")
    assert [starts for _, starts in collect_sorted_tuples(result_df)] == [[]] * len(
        clean_texts
    ) + [[len(text) + 5] for text in long_texts]


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("ssn", "000-12-3456"),
        ("phone", "555-555-0199"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_masks_value_at_any_offset_in_long_punctuation_line(spark, tagger, kind, value):
    # Synthetic records. Each comma is a token, so adding commas shifts the value across token 1,024.
    templates = [
        "," * n_commas + f" {kind.upper()}: {{}} ," for n_commas in range(1_008, 1_028)
    ]
    masked = mask_texts(
        spark, tagger, [template.format(value) for template in templates]
    )
    assert masked == [template.format(f"<{kind.upper()}>") for template in templates]


def test_unbatched_decoding_of_long_sequences_matches_batched(monkeypatch):
    rng = np.random.default_rng(2)
    model = Crf(rng.normal(size=(6, 3)), rng.normal(size=(4, 3)))
    model.moves[[0, -1], 2] = -np.inf
    bounds = np.array([0, 5, 20_000, 20_003, 22_000])
    features = rng.integers(6, size=(2, bounds[-1]))
    unbatched_tags = model.viterbi(features, bounds)
    monkeypatch.setattr(crf, "_LONGEST_IN_BATCH", bounds[-1])
    assert unbatched_tags.tolist() == model.viterbi(features, bounds).tolist()


def test_tagger_learns_entity_types_from_training_data(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    badge_span = {"kind": "badge", "start": 6, "end": 11}
    rows = [(f"badge Z-{100 + i} was lost", [badge_span]) for i in range(90)]
    rows += [
        (None, None),
        ("no badge here", [None, {"kind": None, "start": 0, "end": 2}]),
    ]
    custom_tagger = pii.train_tagger(make_df(spark, schema, rows))
    assert custom_tagger.tag(["the badge Q-777 was found", ""]) == [
        [("badge", 10, 15)],
        [],
    ]
    assert pii.train_tagger(make_df(spark, schema, [])).tag(["badge Q-777"]) == [[]]
