SELECT v.site_id, v.reading_date, s.site_name, count(DISTINCT validated_id) AS inverter_rows,
    count(idc) AS strings, count(*) FILTER (weak) AS weak_strings,
    avg(deviation) AS mean_deviation, sum(idc::DOUBLE * vdc::DOUBLE / 1000) AS power_kw
FROM daily_validated_data v
LEFT JOIN $string_readings USING (validated_id)
LEFT JOIN sites s ON s.site_id = v.site_id
WHERE v.site_id IS NOT NULL
GROUP BY ALL
