"""Finding licence statements with ordered signature rules, in built-in functions only.

Most texts have no rule's keyword and cost one pass. The rules travel as one constant array, so the
plan does not grow with them, and nothing is shuffled.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from mainstreet.llm.frames import ascii_lower, let, text_or_empty, with_struct_fields
from mainstreet.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from mainstreet.runtime import repartition_small_input

# Digits, the letters a to z, and everything beyond ASCII.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_RULES_SCHEMA = (
    "array<struct<label: string, keywords: array<string>, pattern: string, confidence: double, "
    "precedence: int>>"
)


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add what each text says about licences. Positions count words from 0.

    - ``detections``: the rules' matches as ``start``, ``end`` (exclusive), ``label`` and
      ``confidence``. A match is suppressed if a longer one contains it, or if a rule that is listed
      earlier matches the same words or overlaps it in part.
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: how often the base phrases
      occur, where the first and the last starts (else null), and their labels.
    - ``labels``, those of both kinds, sorted; ``score``, the highest confidence; and ``n_words``.

    A null or empty text has no words, no labels and the score 0.
    """

    def findings(words: Column) -> Column:
        parts = struct(
            _match_base_phrases(words, base_phrases).alias("base"),
            let(_match_rules(words, rules), _drop_suppressed_matches).alias("found"),
        )
        return let(
            parts, lambda both: _summarize_matches(words, both["base"], both["found"])
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0)
    return with_struct_fields(repartition_small_input(documents), let(words, findings))


def _summarize_matches(words: Column, base: Column, found: Column) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        size(base).cast("bigint").alias("n_base"),
        array_min(base["start"]).cast("bigint").alias("first_word"),
        array_max(base["start"]).cast("bigint").alias("last_word"),
        sort_array(array_distinct(base["label"])).alias("base_labels"),
        sort_array(array_union(base["label"], found["label"])).alias("labels"),
        coalesce(array_max(found["confidence"]), lit(0.0)).alias("score"),
        found.alias("detections"),
    )


def _find_word_positions(words: Column, holds) -> Column:
    """The positions of the words for which ``holds(word)`` is true."""
    return array_compact(transform(words, lambda word, place: when(holds(word), place)))


def _match_base_phrases(words: Column, phrases: Mapping[str, str]) -> Column:
    def places(phrase: list[str], label: str) -> Column:
        def goes_on(start: Column) -> Column:
            return array(*(get(words, start + i) for i in range(len(phrase)))) == lit(
                phrase
            )

        starts = F.filter(
            _find_word_positions(words, lambda word: word == phrase[0]), goes_on
        )
        named = lit(label).alias("label")
        found = transform(starts, lambda start: struct(start.alias("start"), named))
        return when(array_contains(words, phrase[0]), found).otherwise(nothing)

    nothing = array().cast("array<struct<start: int, label: string>>")
    return concat(
        nothing, *(places(phrase.split(), label) for phrase, label in phrases.items())
    )


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Every match of every rule whose keyword the text has, by start."""
    listed = [
        rule._asdict()
        | {"pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])", "precedence": place}
        for place, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    all_rules = from_json(lit(json.dumps(listed)), _RULES_SCHEMA)

    def matches_of(rule: Column, text: Column) -> Column:
        def spans(marked: Column) -> Column:
            return zip_with(
                _find_word_positions(marked, lambda word: word.startswith("<")),
                _find_word_positions(marked, lambda word: word.endswith(">")),
                lambda first, last: struct(
                    first.alias("start"),
                    (last + 1).alias("end"),
                    *(
                        rule[name].alias(name)
                        for name in ("precedence", "label", "confidence")
                    ),
                ),
            )

        return let(
            split(regexp_replace(text, rule["pattern"], lit("<$0>")), " "), spans
        )

    def search(present: Column, text: Column) -> Column:
        def applies(rule: Column) -> Column:
            is_gated_in = arrays_overlap(rule["keywords"], present)
            return when(is_gated_in, regexp_like(text, rule["pattern"]))

        matching = F.filter(all_rules, applies)
        return flatten(transform(matching, lambda rule: matches_of(rule, text)))

    def if_any(present: Column) -> Column:
        found = let(array_join(words, " "), lambda text: search(present, text))
        return when(size(present) > 0, sort_array(found)).otherwise(array())

    return let(
        array_distinct(F.filter(words, lambda word: word.isin(keywords))), if_any
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        is_inside = (match["start"] <= other["start"]) & (other["end"] <= match["end"])
        precedes = other["precedence"] < match["precedence"]
        return overlaps & when(contains == is_inside, precedes).otherwise(contains)

    def survivors(reach: Column) -> Column:
        def survives(match: Column, place: Column) -> Column:
            near = sequence(
                greatest(place - reach, lit(0)), least(place + reach, size(matches) - 1)
            )
            return ~exists(near, lambda other: suppresses(get(matches, other), match))

        return transform(
            F.filter(matches, survives), lambda one: one.dropFields("precedence")
        )

    # A rule starts at most one match at a word, so overlapping matches are at most this far apart
    # in the list. That keeps a text full of notices from costing the square of their number.
    longest = array_max(transform(matches, lambda match: match["end"] - match["start"]))
    return let(longest * size(array_distinct(matches["precedence"])), survivors)
