SELECT listing_id, state, industry, business_name, address, external_link, phone_number,
       additional_info, emails, business_hours, zip_code, city, county,
       is_duplicate, address_rank
FROM ${report_rows}
