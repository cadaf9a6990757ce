"""Expected output columns for each job, in order. The type defaults to string if omitted."""

from pyspark.sql import DataFrame

EXPECTED_COLUMNS = {
    "workbook_scan": "file_name row_pos:bigint country state_name city industry",
    "distinct_states": "state_name state",
    "search_plan": "state city_pos:int industry_pos:int search_city industry search_url",
    "keyword_fill": "source_file row_pos:bigint country state_name city industry",
    "state_keyword_lists": (
        "source_file country state_name state_pos:int cities industries searches:bigint"
    ),
    "keyword_search_plan": (
        "source_file city_row:bigint industry_row:bigint state city industry search_url"
    ),
    "keyword_sheet_audit": "source_file row_pos:bigint problem country state_name",
    "city_links": "home_url link_pos:int city_url state city",
    "category_links": "city_url category_pos:int category_url label",
    "profile_links": "page_url card_pos:int profile_url",
    "profile_fields": "profile_url field field_pos:int value",
    "profile_records": (
        "profile_url has_details:boolean business_name address external_link phone_number "
        "business_hours teaser bullets additional_info"
    ),
    "profile_field_census": "field header pages:bigint filled_pages:bigint share:double",
    "website_body_text": "url body_text",
    "website_links": "url link_pos:int link is_internal:boolean",
    "contact_links": "url href contact_url is_fetched:boolean",
    "page_emails": "url email mentions:int",
    "harvest_emails": "listing_id:bigint contact_url emails email_count:int",
    "site_email_crawl": "external_link email hops:int page_url",
    "shared_emails": "email hosts:bigint pages:bigint first_host",
    "zip_dimension": "state row_pos:int zip_code city county",
    "directory_harvest": (
        "state profile_url search_city industry business_name address external_link phone_number "
        "additional_info emails business_hours"
    ),
    "targeted_harvest": (
        "state profile_url search_city industry business_name address external_link phone_number "
        "additional_info emails business_hours"
    ),
    "harvest_resume": (
        "state profile_url search_city industry business_name address external_link phone_number "
        "additional_info emails business_hours"
    ),
    "fetch_frontier": "stage url attempts:bigint last_attempt_at:timestamp",
    "harvest_outcomes": "state profile_url search_city outcome last_url last_status:int",
    "keyword_sample_harvest": (
        "source_file city_row:bigint industry_row:bigint card_pos:int state city industry "
        "profile_url business_name address external_link phone_number business_hours"
    ),
    "category_sample_harvest": (
        "home_url card_pos:int state city category_url profile_url business_name address "
        "external_link phone_number business_hours"
    ),
    "category_full_harvest": (
        "city_url category_pos:int card_pos:int state city category_url profile_url business_name "
        "address external_link phone_number business_hours"
    ),
    "city_file_inventory": "file_path file_name state search_city size_bytes:bigint status",
    "city_file_scan": (
        "file_name row_pos:bigint state search_city industry business_name address external_link "
        "phone_number additional_info emails business_hours"
    ),
    "city_file_rejects": "file_name row_pos:bigint state reason",
    "city_file_layouts": (
        "header files:bigint first_file column_count:int missing_fields extra_fields"
    ),
    "backup_reconcile": "file_name status results_bytes:bigint backup_bytes:bigint copies:bigint",
    "city_file_export": (
        "output_name state search_city industry business_name address external_link phone_number "
        "additional_info emails business_hours"
    ),
    "state_report": (
        "listing_id:bigint state industry business_name address external_link phone_number "
        "additional_info emails business_hours zip_code city county is_duplicate:boolean "
        "address_rank:bigint"
    ),
    "state_report_zip5": (
        "listing_id:bigint state business_name address zip_code zip5 city county "
        "is_duplicate:boolean"
    ),
    "listing_rejects": "listing_id:bigint state zip_code reason zip_state",
    "state_workbook_export": (
        "state sheet_pos:bigint industry business_name address external_link phone_number "
        "additional_info emails business_hours zip_code city county is_yellow:boolean"
    ),
    "state_cleanup_report": (
        "state file_name row_pos:bigint industry business_name address external_link phone_number "
        "additional_info emails business_hours zip_code city county is_duplicate:boolean "
        "address_rank:bigint"
    ),
    "state_cleanup_keep_extras": (
        "state file_name row_pos:bigint business_name address zip_code city county "
        "is_duplicate:boolean extras"
    ),
    "harvest_to_report": (
        "state profile_url search_city industry business_name address external_link phone_number "
        "additional_info emails business_hours zip_code city county is_duplicate:boolean "
        "address_rank:bigint"
    ),
    "results_folder_publish": (
        "file_name kind state search_city data_rows:bigint rows_with_emails:bigint "
        "yellow_rows:bigint"
    ),
    "zip_audit": "listing_id:bigint state address zip_code reason",
    "missing_zip_count": "state usable_rows:bigint missing_zips:bigint missing_share:double",
    "cleanup_funnel": (
        "state input_rows:bigint identified:bigint usable:bigint with_zip:bigint matched:bigint "
        "report_rows:bigint flagged_rows:bigint"
    ),
    "address_counts": "state address row_count:bigint profiles:bigint count_rank:bigint",
    "duplicate_rows": (
        "listing_id:bigint state address business_name phone_number city county group_rows:bigint "
        "group_names:bigint first_listing_id:bigint"
    ),
    "address_variants": "state address_key spellings:bigint row_count:bigint usual_address",
    "address_parts": "listing_id:bigint street town address_state zip5",
    "opening_hours_schedule": (
        "listing_id:bigint weekday:int status opens closes closes_next_day:boolean "
        "open_minutes:int"
    ),
    "field_completeness": (
        "state field total_rows:bigint filled_rows:bigint distinct_values:bigint max_length:int"
    ),
    "state_row_index": "listing_id:bigint state row_index:bigint",
    "approx_heavy_contacts": "field value count_estimate:bigint",
    "first_sightings": "state profile_url card_id:bigint search_city industry sightings:bigint",
    "pending_profiles": "state profile_url card_id:bigint queue_pos:bigint",
    "search_yield": (
        "state search_city industry cards:bigint profiles:bigint new_profiles:bigint "
        "city_is_empty:boolean"
    ),
    "industry_overlap": (
        "state industry_a industry_b profiles_a:bigint profiles_b:bigint shared_profiles:bigint "
        "jaccard:double"
    ),
    "redundant_city_pairs": "state city_a city_b shared_profiles:bigint jaccard:double",
    "approx_profile_reach": "level:int state industry profiles_estimate:bigint",
    "approx_fetch_time_quantiles": (
        "kind fetch_day:date fetches:bigint p50_ms:int p90_ms:int p99_ms:int"
    ),
    "approx_visited_filter": "state profile_url",
    "county_industry_rollup": (
        "level:int state county industry report_rows:bigint flagged_rows:bigint businesses:bigint "
        "with_website:bigint"
    ),
    "top_cities_per_state": "state city_rank:int city businesses:bigint share:double",
    "category_counts": "industry category listing_rows:bigint businesses:bigint",
    "category_associations": (
        "category_a category_b together:bigint confidence:double lift:double"
    ),
    "industry_keyword_match": "listing_id:bigint industry matched verdict",
    "industry_classifier": (
        "listing_id:bigint industry predicted_industry confidence:double is_suspect:boolean"
    ),
    "business_segments": "listing_id:bigint category_count:int segment:int",
    "business_clusters": "profile_url cluster_url cluster_size:bigint",
    "business_master": (
        "cluster_url profiles:bigint listing_rows:bigint business_name address phone_number "
        "external_link emails"
    ),
    "similar_business_names": "state zip_code name similar_name similarity:double",
    "duplicate_match_scores": (
        "address_key occupants:bigint profile_a profile_b name_agreement phone_agreement "
        "website_agreement categories_agreement match_probability:double is_same_business:boolean "
        "business_id"
    ),
    "website_chains": "host businesses:bigint states:bigint addresses:bigint",
    "contact_list": "state email businesses:bigint listing_id:bigint business_name phone_number",
    "email_refresh_changes": "state profile_url email change",
    "page_store_upsert": (
        "url fetch_id:bigint fetched_at:timestamp landing_url html_length:int last_status:int"
    ),
    "listing_upsert": (
        "state profile_url listing_id:bigint industry business_name address external_link "
        "phone_number additional_info emails business_hours harvested_at:timestamp "
        "first_harvested_at:timestamp harvests:bigint"
    ),
    "listing_history": (
        "state profile_url version:int business_name address phone_number external_link "
        "valid_from:timestamp valid_to:timestamp"
    ),
    "harvest_turnover": (
        "state profile_url week_start:date change listing_id:bigint search_city business_name"
    ),
    "zip_dimension_merge": "state zip_code old_rows:bigint new_rows:bigint action",
    "report_incremental_refresh": (
        "listing_id:bigint state address city county is_duplicate:boolean change"
    ),
    "stream_first_sightings": (
        "state profile_url card_id:bigint search_city industry first_seen_at:timestamp"
    ),
    "stream_search_sessions": (
        "state search_city started_at:timestamp ended_at:timestamp cards:bigint "
        "last_industry_pos:int"
    ),
    "stream_card_fetch_match": (
        "card_id:bigint profile_url seen_at:timestamp fetch_id:bigint fetched_at:timestamp"
    ),
    "stream_profile_records": (
        "profile_url fetch_id:bigint has_details:boolean business_name address external_link "
        "phone_number business_hours additional_info"
    ),
    "stream_website_emails": "host email first_seen_at:timestamp last_seen_at:timestamp",
    "stream_fetch_health": (
        "hour_start:timestamp kind fetches:bigint failures:bigint timeouts:bigint "
        "max_elapsed_ms:int"
    ),
    "stream_shared_addresses": "state address businesses:bigint shared_since:timestamp",
    "stream_city_files": (
        "state file_name row_pos:bigint industry business_name address external_link phone_number "
        "additional_info emails business_hours zip_code city county"
    ),
}


def assert_columns(job: str, df: DataFrame) -> None:
    columns = (
        name if dtype == "string" else f"{name}:{dtype}" for name, dtype in df.dtypes
    )
    assert (actual := " ".join(columns)) == EXPECTED_COLUMNS[job], actual
