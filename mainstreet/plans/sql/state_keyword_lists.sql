SELECT source_file, country, state_name,
       (row_number() OVER (PARTITION BY source_file, country ORDER BY state_name) - 1)::INT
           AS state_pos,
       coalesce(string_agg(city, '|' ORDER BY row_pos), '') AS cities,
       coalesce(string_agg(industry, '|' ORDER BY row_pos), '') AS industries,
       count(city) * count(industry) AS searches
FROM ${keyword_fill}
WHERE country IS NOT NULL AND state_name IS NOT NULL
GROUP BY source_file, country, state_name
