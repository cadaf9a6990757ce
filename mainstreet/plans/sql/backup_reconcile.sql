WITH files AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name FROM city_files
), results AS (
    SELECT *, count(*) OVER (PARTITION BY content) - 1 AS others
    FROM files
    WHERE file_path = 'results/' || file_name
), backup AS (
    SELECT * FROM files WHERE file_path = 'backup/' || file_name
)
SELECT file_name,
       CASE WHEN b.content IS NULL THEN 'results_only'
            WHEN r.content IS NULL THEN 'backup_only'
            WHEN r.content = b.content THEN 'same'
            ELSE 'different' END AS status,
       strlen(r.content) AS results_bytes,
       strlen(b.content) AS backup_bytes,
       CASE WHEN strlen(r.content) > 2 THEN others ELSE 0 END AS copies
FROM results r
FULL JOIN backup b USING (file_name)
