-- One row per validated row and tracker that has a rule.
SELECT validated_id, site_id, reading_date, mppt_no, strings_per_mppt, dc_load_kw,
    [idc_1, idc_2, idc_3, idc_4, idc_5, idc_6][mppt_no] AS idc,
    [vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6][mppt_no] AS vdc
FROM $keyed_validated_rows JOIN $effective_rules USING (site_id, inverter_key)
WHERE mppt_no BETWEEN 1 AND 6
