"""Tests for column expressions. All addresses, phone numbers and emails are synthetic."""

import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import array, col, lit

from mainstreet.functions import contacts, text, times, urls
from tests import by_hand
from tests.helpers import make_df, collect_rows


def assert_function_results(spark, function, expected: dict, dtype: str = "string"):
    input_df = make_df(spark, f"value {dtype}", [(value,) for value in expected])
    results = collect_rows(
        input_df.select("value", function(col("value")).alias("result"))
    )
    assert {row["value"]: row["result"] for row in results} == expected


def test_zip_code_matches_only_at_end_of_address(spark):
    expected = {
        "1 Elm St, NJ 07001": "07001",
        "1 Elm St, NJ 07001-1234": "07001-1234",
        "1 Elm St, NJ 07001-1234\n": "07001-1234",
        "1234567": "34567",
        "12345-67890": "67890",
        "NJ 07001 ": None,
        "NJ 07001\r\n": None,
        "NJ 07001\n\n": None,
        "NJ ０７００１": None,
        "": None,
        None: None,
    }
    assert_function_results(spark, contacts.zip_code, expected)


def test_email_extraction_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    tokens = ["a", "Bc", "@", ".", "com", " ", "1", "-", "_", "+", "é", "@x.org"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    assert_function_results(
        spark,
        contacts.emails_in,
        {t: by_hand.extract_emails(t) for t in [*texts, None]},
    )


def test_emails_are_found_after_a_very_long_word(spark):
    assert_function_results(
        spark, contacts.emails_in, {"x" * 2_000_000 + " a@b.example": ["a@b.example"]}
    )


def test_formatted_email_list_is_sorted_and_deduplicated(spark):
    expected = {
        "b@x.example A@x.example b@x.example": "['A@x.example', 'b@x.example']",
        "['cut@x.example', 'of": "['cut@x.example']",
        "nothing": "[]",
        None: "[]",
    }
    assert_function_results(
        spark,
        lambda value: contacts.format_email_list(contacts.emails_in(value)),
        expected,
    )


def test_phone_key_requires_exactly_ten_digits(spark):
    expected = {
        "(555) 555-0101": "5555550101",
        "1 555 555 0101": None,
        "Call us": None,
        None: None,
    }
    assert_function_results(spark, contacts.phone_key, expected)


def test_address_key_ignores_case_spacing_and_punctuation(spark):
    assert_function_results(
        spark, contacts.address_key, {" 1 ELM\xa0St.,\tÑu ": "1 elm st ñu", ".": ""}
    )


def test_trimmed_removes_only_unicode_whitespace(spark):
    expected = {
        "\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b",
        "\x1fa": "\x1fa",
        " ": "",
        None: None,
    }
    assert_function_results(spark, text.trimmed, expected)


def test_categories_parses_lists_and_ignores_free_text(spark):
    expected = {
        "A, B,,A ,": ["A", "B"],
        "We sell A, B.": [],
        "A,\nB": [],
        "": [],
        None: [],
    }
    assert_function_results(spark, text.categories, expected)


def test_trigrams_count_code_points(spark):
    assert_function_results(
        spark, text.trigrams, {"aaaa": ["aaa"], "a🔧\nb": ["a🔧\n", "🔧\nb"], "a🔧": []}
    )


def test_host(spark):
    expected = {
        "https://WWW.Shop.example:8080/a?b": "shop.example:8080",
        "http://a.example?to=https://b.example": "a.example",
        "file:///tmp": None,
        "http://www.": None,
        "mailto:a@b.example": None,
    }
    assert_function_results(spark, urls.host, expected)


def test_builds_where_param_and_file_name_from_city_path(spark):
    def build_where_param_and_file_name(path):
        location = urls.parse_state_and_city(path)
        file_name = urls.city_file_name(
            urls.city_slug(location["city"]), location["state"]
        )
        return array(
            urls.build_where_param(location["city"], location["state"]), file_name
        )

    expected = {
        "ca/los%20angeles": ["los%20angeles,%20ca", "los_angeles_ca.csv"],
        "ca": [None, None],
        "ca/x/": [None, None],
    }
    assert_function_results(spark, build_where_param_and_file_name, expected)


def test_search_urls_encode_only_spaces(spark):
    expected = {"\tFood & Drink ": "root/results?term=Food%20&%20Drink&where=x"}
    assert_function_results(
        spark, lambda term: urls.search_url("root", term, lit("x")), expected
    )


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC): date(2025, 3, 3),
        datetime(2025, 3, 10, tzinfo=UTC): date(2025, 3, 10),
        datetime(1969, 12, 28, 12, tzinfo=UTC): date(1969, 12, 22),
    }
    assert_function_results(spark, times.utc_week, expected, "timestamp")
