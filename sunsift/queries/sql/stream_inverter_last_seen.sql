SELECT lower(trim(site_name, ' ')) AS site_key, lower(trim(inverter_name, ' ')) AS inverter_key,
    count(*) AS rows_seen, max(reading_date) AS last_date,
    last(hw_id ORDER BY reading_date, staging_id) AS hw_id,
    last(r.idc_total ORDER BY reading_date, staging_id) AS idc_total,
    max(reading_date) FILTER (r.idc_total > 0) AS last_producing_date
FROM raw_daily_staging r
WHERE site_key != '' AND inverter_key != '' AND reading_date IS NOT NULL
GROUP BY site_key, inverter_key
