"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer is a closed syncmer if the smallest of its inner substrings of ``s`` symbols lies at either
edge. That depends on the k-mer alone, so a passage has the same anchors in every text that holds
it, and of any ``k - s`` consecutive k-mers at least one is chosen.

A fingerprint lists a text's anchors in order, as ``<hash>:<distance from the anchor before>``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from mainstreet.functions.text import jaccard
from mainstreet.llm.frames import let, text_or_empty, with_struct_fields

# Scripts without spaces: Thai and Lao, the Japanese syllabaries, and the CJK ideographs.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# What a symbol is. Words are cut every 16 characters, and in those scripts every one.
WORDS = rf"[^\s{_UNSPACED_SCRIPTS}]{{1,16}}|\S"
CHARACTERS = "(?s)."


def fingerprint(
    text: Column | str, k: int = 5, s: int = 1, symbol: str = WORDS
) -> Column:
    """The fingerprint of a text, whose symbols are the matches of the pattern ``symbol``.

    A text too short to have a syncmer has one anchor, for all its symbols. So has an empty or
    null text.
    """
    if not 0 < s < k:
        raise ValueError("inner substrings must be shorter than k-mers")

    def starts(values: Column, width: int) -> Column:
        last = size(values) - width
        return when(last >= 0, sequence(lit(0), last)).otherwise(array())

    def window(values: Column, start: Column, width: int) -> list[Column]:
        return [get(values, start + step if step else start) for step in range(width)]

    def is_closed(inner: Column, start: Column) -> Column:
        ranks = window(inner, start, k - s + 1)
        return least(ranks[0], ranks[-1]) == least(*ranks)

    def listed(symbols: Column, chosen: Column) -> Column:
        def anchor(start: Column, place: Column) -> Column:
            distance = start - coalesce(get(chosen, place - 1), lit(0))
            name = xxhash64(*window(symbols, start, k))
            return concat(_short_hex(name), lit(":"), distance.cast("string"))

        whole = concat(_short_hex(xxhash64(symbols)), lit(":0"))
        anchored = array_join(transform(chosen, anchor), " ")
        return when(size(chosen) > 0, anchored).otherwise(whole)

    def of_symbols(symbols: Column) -> Column:
        inner = symbols
        if s > 1:
            inner = transform(
                starts(symbols, s), lambda at: xxhash64(*window(symbols, at, s))
            )
        k_mers = starts(symbols, k)
        chosen = let(
            inner, lambda ranks: F.filter(k_mers, lambda at: is_closed(ranks, at))
        )
        return let(chosen, lambda places: listed(symbols, places))

    found = regexp_extract_all(text_or_empty(text), lit(symbol), 0)
    return let(transform(found, lambda one: xxhash64(one)), of_symbols)


def with_fingerprints(
    documents: DataFrame, text: str = "text", name: str = "fingerprint", **options
) -> DataFrame:
    """Add the column ``name`` with the ``fingerprint`` of the column ``text``."""
    return with_struct_fields(
        documents, struct(fingerprint(text, **options).alias(name))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of two fingerprints' distinct anchors that both have, from 0 to 1.

    Anchors match if both their k-mers and their distances from the anchor before are equal, so a
    passage counts wherever it has moved, and a chance k-mer mostly does not. Null gives null.
    """
    ours, theirs = (array_distinct(split(side, " ")) for side in (left, right))
    return let(ours, lambda one: let(theirs, lambda other: jaccard(one, other)))


def anchors(fingerprints: DataFrame) -> DataFrame:
    """``doc_id``, ``anchor`` and ``position``, in symbols, of each anchor of each ``fingerprint``.

    In two texts, the anchors of a shared passage have equal differences of position. Repeated
    rows count once.
    """
    listed = fingerprints.select(
        "doc_id",
        xxhash64("fingerprint").alias("version"),
        posexplode(split("fingerprint", " ")).alias("place", "entry"),
    )
    distance = substring_index("entry", ":", -1).cast("bigint")
    so_far = Window.partitionBy("doc_id", "version").orderBy("place")
    return listed.distinct().select(
        "doc_id",
        substring_index("entry", ":", 1).alias("anchor"),
        F.sum(distance).over(so_far).alias("position"),
    )


def _short_hex(name: Column) -> Column:
    return F.hex(shiftrightunsigned(name, 32))
