SELECT site_key, count(*) AS days_delivered, median(delay)::DOUBLE AS median_delay,
    max(delay)::INT AS max_delay, count(*) FILTER (delay > 7) AS late_days
FROM (
    SELECT lower(trim(site_name, ' ')) AS site_key,
        make_timestamp(epoch_us(min(u.loaded_at)))::DATE - reading_date AS delay
    FROM raw_daily_staging JOIN upload_batch u USING (upload_id)
    WHERE site_name IS NOT NULL AND reading_date IS NOT NULL AND u.loaded_at IS NOT NULL
    GROUP BY site_key, reading_date
)
GROUP BY site_key
