"""Detect and mask personal data (PII) using regex patterns supplemented by a trained tagger."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, xxhash64

from mainstreet.llm.arrays import iter_slices
from mainstreet.llm.frames import text_or_empty
from mainstreet.llm.pii_examples import generate_labelled_examples
from mainstreet.llm.pii_tagger import Span, Tagger
from mainstreet.runtime import repartition_small_input

MAX_EXAMPLES = 5_000

# The leading assertions only skip attempts that must fail, keeping matching linear on long runs.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on rows of short ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    Samples at most ``max_examples`` rows by a hash of their text. Null spans are ignored. A tagger
    trained without any spans predicts none.
    """
    df = labelled.select(
        text_or_empty().alias("text"), array_compact("spans").alias("spans")
    )
    examples = df.orderBy(xxhash64("text"), "spans").limit(max_examples).collect()
    spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()]
        for row in examples
    ]
    valid_spans = [
        [span for span in row_spans if None not in span] for row_spans in spans
    ]
    return Tagger.fit([row.text for row in examples], valid_spans)


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add PII ``spans`` with ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``.

    Separate regex patterns detect e-mail addresses, IPv4 addresses, card numbers that pass the Luhn
    check and international phone numbers. The tagger adds spans that are not contained in a pattern
    match and pass the validation for their kind, if any.

    If no tagger is given, one is trained on the built-in examples. It detects names and credentials
    after a cue word, street addresses, national phone numbers, social security numbers, IBANs and
    obfuscated e-mail addresses, and separates adjacent numbers that a pattern would match as one.

    Spans are sorted by start, then by kind in the order listed here. Null or empty text has no
    spans. Detection needs no shuffle.
    """
    return _with_pii_column(
        documents,
        tagger,
        "spans",
        _SPANS_SQL_TYPE,
        pa.list_(_SPAN_ARROW_TYPE),
        lambda _, spans: spans,
    )


def mask_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's kind. Null text stays null.
    """
    return _with_pii_column(
        documents, tagger, "text", "string", pa.string(), _mask_spans
    )


def _with_pii_column(
    documents: DataFrame,
    tagger: Tagger | None,
    output_col: str,
    sql_type: str,
    arrow_type: pa.DataType,
    output_fn: Callable,
) -> DataFrame:
    tagger = tagger or train_tagger(generate_labelled_examples(documents.sparkSession))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_slices(batches):
            texts = chunk.to_pylist()
            tagged = zip(texts, tagger.tag([text or "" for text in texts]), strict=True)
            results = [
                output_fn(text, _merge_spans(text or "", spans))
                for text, spans in tagged
            ]
            yield pa.array(results, arrow_type)

    text = col("text").cast("string")
    return repartition_small_input(documents).withColumn(
        output_col, arrow_udf(scan, sql_type)(text)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, sorted by start, then kind."""
    has_digit = any(digit in text for digit in "0123456789")
    spans = [
        (kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid_match(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]+", "", value)
    if kind == "email":
        return bool(re.search(r"@|[\[(]at[\])]", value))
    if kind == "address":
        return bool(digits)
    if kind == "ip":
        octets = [re.fullmatch("0*([0-9]{1,3})", octet) for octet in value.split(".")]
        return len(octets) == 4 and all(
            octet and int(octet[1]) <= 255 for octet in octets
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ssn":
        return len(digits) == 9
    if kind == "secret":
        return bool(re.fullmatch(r"(?![A-Za-z][a-z]*$|[A-Z]*$)\S{8,}", value))
    if kind == "iban":
        return _passes_mod_97(value.replace(" ", ""))
    return True


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _merge_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    starts = [start for _, start, _ in pattern_spans]
    max_ends = list(accumulate((end for _, _, end in pattern_spans), max, initial=0))
    extra_spans = [
        (kind, start, end, False)
        for kind, start, end in tagger_spans
        if max_ends[bisect_right(starts, start)] < end
        and _is_valid_match(kind, text[start:end])
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + extra_spans,
        key=lambda span: span[1],
    )


def _mask_spans(
    text: str | None, spans: list[tuple[str, int, int, bool]]
) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
