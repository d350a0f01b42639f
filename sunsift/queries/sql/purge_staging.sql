WITH lacking AS (
    SELECT * EXCLUDE (staging_id, loaded_at) FROM raw_daily_staging
    EXCEPT
    SELECT * EXCLUDE (raw_history_id, staging_id) FROM $history_insert_ignore
), purged AS (
    SELECT upload_id FROM upload_batch
    EXCEPT
    SELECT upload_id FROM lacking
)
SELECT upload_id,
    count(purged.upload_id) AS rows_purged,
    count(*) - rows_purged AS rows_left
FROM raw_daily_staging
LEFT JOIN purged USING (upload_id)
GROUP BY upload_id
