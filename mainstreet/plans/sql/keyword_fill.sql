SELECT source_file, row_pos,
       last_value(country IGNORE NULLS) OVER so_far AS country,
       last_value(state_name IGNORE NULLS) OVER so_far AS state_name,
       city, industry
FROM keyword_rows
WINDOW so_far AS (PARTITION BY source_file ORDER BY row_pos)
