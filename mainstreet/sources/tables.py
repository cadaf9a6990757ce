"""Schemas and loader for the Parquet tables that jobs read from a data folder."""

from pyspark.sql import DataFrame, SparkSession

_FETCH_SCHEMA = (
    "fetch_id bigint, url string, final_url string, status int, fetched_at timestamp, "
    "elapsed_ms int, html string"
)

SCHEMAS = {
    "state_codes": "state_name string, state string",
    "industry_terms": "industry string, industry_pos int, keywords array<string>",
    "keyword_workbooks": "file_name string, content binary",
    "keyword_rows": (
        "source_file string, row_pos bigint, country string, state_name string, city string, "
        "industry string"
    ),
    "directory_pages": _FETCH_SCHEMA + ", kind string",
    "website_pages": _FETCH_SCHEMA,
    "zip_pages": _FETCH_SCHEMA,
    "zip_places": "state string, zip_code string, city string, county string",
    "search_cards": (
        "card_id bigint, state string, search_city string, city_pos int, industry string, "
        "industry_pos int, card_pos int, profile_url string, seen_at timestamp, "
        "logged_at timestamp"
    ),
    "visited_profiles": "profile_url string, state string, visited_at timestamp",
    "city_files": "file_path string, modified_at timestamp, content string",
    "listings": (
        "listing_id bigint, state string, search_city string, source_file string, "
        "row_pos bigint, profile_url string, industry string, business_name string, "
        "address string, external_link string, phone_number string, additional_info string, "
        "emails string, business_hours string, harvested_at timestamp, loaded_at timestamp"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
