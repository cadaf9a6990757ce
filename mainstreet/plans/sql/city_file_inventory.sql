WITH files AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS size_bytes
    FROM city_files
)
SELECT file_path, file_name, state,
       left(file_name, -length('_' || state || '.csv')) AS search_city,
       size_bytes,
       CASE WHEN file_path <> 'results/' || file_name THEN 'other_folder'
            WHEN state IS NULL THEN 'other_name'
            WHEN size_bytes <= 2 THEN 'empty'
            ELSE 'read' END AS status
FROM files
LEFT JOIN (SELECT DISTINCT state FROM state_codes) ON ends_with(file_name, '_' || state || '.csv')
