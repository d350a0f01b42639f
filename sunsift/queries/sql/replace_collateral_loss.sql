WITH held AS (
    SELECT site_name, reading_date, upload_id AS last_upload_id, count(*) AS lost_rows
    FROM raw_daily_staging
    GROUP BY site_name, reading_date, upload_id
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY site_name, reading_date)
)
SELECT site_name, reading_date, last_upload_id, min(upload_id) AS erased_by_upload_id, lost_rows
FROM held
JOIN (SELECT DISTINCT upload_id, site_name FROM raw_daily_staging) USING (site_name)
JOIN (SELECT DISTINCT upload_id, reading_date FROM raw_daily_staging)
    USING (upload_id, reading_date)
WHERE upload_id > last_upload_id
GROUP BY ALL
