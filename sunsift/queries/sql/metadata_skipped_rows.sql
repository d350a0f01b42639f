SELECT upload_id, row_no,
    CASE WHEN site_name IS NULL THEN 'missing_site'
        WHEN inverter_name IS NULL THEN 'missing_inverter'
        ELSE 'missing_mppt' END AS reason,
    cell['site_name'] AS site_cell,
    cell['inverter_name'] AS inverter_cell,
    cell['mppt_no'] AS mppt_cell
FROM $clean_metadata_rows JOIN $design_row_fields USING (upload_id, row_no)
WHERE site_name IS NULL OR inverter_name IS NULL OR mppt_no IS NULL
