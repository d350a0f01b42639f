-- The staged site names that match nothing, with the rows that they cost.
SELECT lower(trim(site_name, ' ')) AS site_key, count(*) AS staged_rows
FROM raw_daily_staging JOIN $resolve_names USING (staging_id)
WHERE site_match = 'none' AND site_key != ''
GROUP BY site_key
