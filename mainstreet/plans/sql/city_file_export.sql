SELECT search_city || '_' || state || '.csv' AS output_name, state, search_city,
       nullif(COLUMNS(['industry', 'business_name', 'address', 'external_link', 'phone_number',
                       'additional_info', 'emails', 'business_hours']), '') AS "\0"
FROM listings
