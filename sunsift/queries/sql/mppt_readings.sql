SELECT staging_id, n::INT AS mppt_no, r.site_id, resolved_inverter_name AS inverter_name,
    reading_date,
    [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6][n] AS idc,
    [vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6][n] AS vdc,
    metadata_id, strings_per_mppt, dc_load_kw, mppt_v_min, mppt_v_max
FROM (FROM raw_daily_staging JOIN $resolve_names USING (staging_id), range(1, 7) t(n)) r
LEFT JOIN $effective_rules m ON m.site_id = r.site_id AND m.mppt_no = n
    AND inverter_key = lower(trim(resolved_inverter_name, ' '))
