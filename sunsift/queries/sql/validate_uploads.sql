FROM $check_vdc_range
UNION ALL BY NAME FROM $check_site_not_found
UNION ALL BY NAME FROM $check_inverter_not_found
UNION ALL BY NAME FROM $check_row_values
