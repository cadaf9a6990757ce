"""Text helpers that handle Unicode whitespace, unlike Spark's ``trim``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    btrim,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_divide,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def replace_literal(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of the literal text ``old``."""
    return replace(text, lit(old), lit(new))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three code points each)."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def categories(additional_info: Column) -> Column:
    """Split a comma-separated description into distinct categories; empty if it is prose."""
    is_list = ~additional_info.contains("\n") & ~F.right(additional_info, lit(1)).isin(
        *".!?"
    )
    items = transform(split(additional_info, ","), trimmed)
    return when(is_list, array_remove(array_distinct(items), "")).otherwise(array())


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct values; null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)
