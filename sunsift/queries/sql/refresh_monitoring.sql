FROM $string_monitoring m
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT upload_id, site_name FROM raw_daily_staging) s
    JOIN (SELECT DISTINCT upload_id, reading_date FROM raw_daily_staging) d USING (upload_id)
    WHERE s.upload_id > m.upload_id
        AND s.site_name = m.site_name AND d.reading_date = m.reading_date
)
