WITH dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(harvested_at)))::DATE AS week
    FROM listings
), standing AS (
    SELECT state, profile_url, week_start, week, listing_id, search_city, business_name
    FROM dated JOIN (SELECT DISTINCT week AS week_start FROM dated) ON week <= week_start
    QUALIFY row_number() OVER (
        PARTITION BY state, profile_url, week_start ORDER BY harvested_at DESC, listing_id DESC
    ) = 1
), looked_for AS (
    SELECT *, week = week_start AS is_present,
           lag(week = week_start)
               OVER (PARTITION BY state, profile_url ORDER BY week_start) AS was_present
    FROM standing
    SEMI JOIN (SELECT state, search_city, week AS week_start FROM dated)
        USING (state, search_city, week_start)
)
SELECT state, profile_url, week_start,
       CASE WHEN was_present IS NULL THEN 'new' WHEN is_present THEN 'back' ELSE 'gone' END
           AS change,
       listing_id, search_city, business_name
FROM looked_for
WHERE is_present IS DISTINCT FROM was_present
