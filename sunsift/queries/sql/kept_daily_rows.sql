-- The cleaned rows that no later file replaces.
WITH cleaned AS MATERIALIZED $clean_daily_rows
SELECT * FROM cleaned r
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT upload_id, site_name FROM cleaned) s
    JOIN (SELECT DISTINCT upload_id, reading_date FROM cleaned) d USING (upload_id)
    WHERE s.upload_id > r.upload_id
        AND s.site_name = r.site_name AND d.reading_date = r.reading_date
)
