SELECT site_id, inverter_key,
    count(DISTINCT mppt_no) AS trackers, count(staging_id) AS staged_rows,
    max(reading_date) AS last_date,
    CASE WHEN staged_rows = 0 THEN 'silent' WHEN trackers = 0 THEN 'unlisted' ELSE 'reporting' END
        AS coverage
FROM (
    SELECT site_id, lower(trim(resolved_inverter_name, ' ')) AS inverter_key,
        staging_id, reading_date
    FROM raw_daily_staging JOIN $resolve_names USING (staging_id)
    WHERE site_id IS NOT NULL AND inverter_name IS NOT NULL
    UNION ALL BY NAME
    SELECT site_id, inverter_key, mppt_no FROM $effective_rules
)
GROUP BY site_id, inverter_key
