SELECT state,
       row_number() OVER (
           PARTITION BY state
           ORDER BY r.address, source_file, row_pos, r.city NULLS LAST, r.county NULLS LAST
       ) - 1 AS sheet_pos,
       nullif(left(regexp_replace(
           COLUMNS(['industry', 'business_name', 'address', 'external_link', 'phone_number',
                    'additional_info', 'emails', 'business_hours', 'zip_code', 'city', 'county']),
           '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', '', 'g'), 32767), '') AS "\0",
       is_duplicate AS is_yellow
FROM ${report_rows} r
