SELECT IF(s.action = 'inserted', NULL, site_id) AS site_id, s.site_name, inverter_name, mppt_no,
    strings_per_mppt, modules_per_string, total_modules, module_wattage, dc_load_kw,
    tilt_degrees, azimuth_degrees, mppt_v_min, mppt_v_max, r.manufacturer, r.action
FROM $merged_rules r LEFT JOIN $merged_sites s USING (site_id)
