WITH unknown AS (
    SELECT site_id, lower(trim(inverter_name, ' ')) AS inverter_key, count(*) AS staged_rows
    FROM raw_daily_staging JOIN $resolve_names USING (staging_id)
    WHERE site_id IS NOT NULL AND inverter_match = 'none' AND inverter_key != ''
    GROUP BY ALL
)
SELECT u.site_id, u.inverter_key, staged_rows, count(DISTINCT m.inverter_key) AS candidates,
    IF(candidates = 1, arg_min(inverter_name, metadata_id), NULL) AS suggested_inverter_name
FROM unknown u
LEFT JOIN $effective_rules m ON m.site_id = u.site_id
    AND ltrim(regexp_extract_all(m.inverter_key, '[0-9]+')[-1], '0')
        = ltrim(regexp_extract_all(u.inverter_key, '[0-9]+')[-1], '0')
GROUP BY u.site_id, u.inverter_key, staged_rows
