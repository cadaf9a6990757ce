WITH sheet AS (
    SELECT f.*, own.country AS own_country, own.state_name AS own_state,
           row_number() OVER (
               PARTITION BY f.source_file, f.country, f.state_name, f.city ORDER BY f.row_pos
           ) AS nth
    FROM ${keyword_fill} f
    JOIN keyword_rows own ON f.source_file = own.source_file AND f.row_pos = own.row_pos
), problems AS (
    SELECT *, 'unplaced' AS problem FROM sheet
    WHERE (city IS NOT NULL OR industry IS NOT NULL) AND (country IS NULL OR state_name IS NULL)
    UNION ALL
    SELECT *, 'unknown_state' FROM sheet
    WHERE country = 'United States' AND own_state IS NOT NULL
      AND own_state NOT IN (SELECT state_name FROM state_codes)
    UNION ALL
    SELECT *, 'carried_state' FROM sheet
    WHERE own_country IS NOT NULL AND own_state IS NULL AND state_name IS NOT NULL
    UNION ALL
    SELECT *, 'repeated_city' FROM sheet
    WHERE nth > 1 AND city IS NOT NULL AND country IS NOT NULL AND state_name IS NOT NULL
)
SELECT source_file, row_pos, problem, country, state_name FROM problems
