WITH placed AS (
    SELECT *
    FROM ${keyword_fill}
    JOIN state_codes USING (state_name)
    WHERE country = 'United States'
)
SELECT source_file, c.row_pos AS city_row, i.row_pos AS industry_row, state, c.city, i.industry,
       replace(
           'https://directory.example.com/results?term='
               || regexp_replace(i.industry, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
               || '&where=' || c.city || ', ' || upper(state),
           ' ', '%20') AS search_url
FROM placed c
JOIN placed i USING (source_file, state)
WHERE c.city IS NOT NULL AND i.industry IS NOT NULL
