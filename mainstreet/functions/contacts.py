"""Column expressions for ZIP codes, addresses, phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from mainstreet.functions.text import WHITE_SPACE

# Patterns for a five-digit ZIP code with an optional four-digit extension, and an email address.
ZIP_PATTERN = r"[0-9]{5}(-[0-9]{4})?"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Anchor matches to the start of a word or the end of the previous match. This does not affect
# results, but keeps the search linear on pages with very long tokens such as inline images.
_EMAIL_START = r"(?:\G|(?<![a-zA-Z0-9._%+-]))"


def zip_code(address: Column | str) -> Column:
    """Extract an address's trailing ZIP or ZIP+4, allowing one final line feed; null if absent."""
    suffix = right(address, lit(len("12345-6789\n")))
    return regexp_substr(suffix, lit(ZIP_PATTERN + r"(?=\n?\z)"))


def address_key(address: Column | str) -> Column:
    """Build an address match key by normalising case, whitespace, periods and commas."""
    return trim(regexp_replace(lower(address), f"[.,{WHITE_SPACE}]+", " "))


def phone_key(phone_number: Column | str) -> Column:
    """Return the digits of a phone number if there are exactly ten, otherwise null."""
    return regexp_substr(
        regexp_replace(phone_number, "[^0-9]+", ""), lit("^[0-9]{10}$")
    )


def emails_in(text: Column | str) -> Column:
    """Extract all email addresses in order, preserving case and duplicates. Never returns null."""
    matches = regexp_extract_all(text, lit(_EMAIL_START + EMAIL_PATTERN), 0)
    return when(contains(text, lit("@")), matches).otherwise(array())


def extract_lowercase_emails(text: Column | str) -> Column:
    """Extract email addresses, lowercased and deduplicated."""
    return array_distinct(transform(emails_in(text), lambda email: lower(email)))


def union_emails(*email_arrays: Column | str) -> Column:
    """Merge and deduplicate email arrays, treating null arrays as empty."""
    return array_distinct(
        concat(*(coalesce(emails, array()) for emails in email_arrays))
    )


def format_email_list(emails: Column | str) -> Column:
    """Serialise sorted, distinct emails in the city file format: ``['a', 'b']`` or ``[]``."""
    items = array_join(sort_array(array_distinct(emails)), "', '")
    return when(size(emails) > 0, concat(lit("['"), items, lit("']"))).otherwise("[]")
