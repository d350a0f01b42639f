-- Where each daily file has each required title; null where it lacks one.
WITH required AS (
    SELECT [
        'Site ID', 'Site', 'HW ID', 'Inverter', 'Date', 'Has RSDs',
        'IDC', 'IDC 1', 'IDC 2', 'IDC 3', 'IDC 4', 'IDC 5', 'IDC 6',
        'VDC', 'VDC 1', 'VDC 2', 'VDC 3', 'VDC 4', 'VDC 5', 'VDC 6'
    ] AS titles, [
        'raw_site_id', 'site_name', 'hw_id', 'inverter_name', 'reading_date', 'has_rsds',
        'idc_total', 'idc_1', 'idc_2', 'idc_3', 'idc_4', 'idc_5', 'idc_6',
        'vdc_avg', 'vdc_1', 'vdc_2', 'vdc_3', 'vdc_4', 'vdc_5', 'vdc_6'
    ] AS names
)
SELECT u.upload_id, n, titles[n] AS title, names[n] AS column_name,
    list_position(h.stripped, titles[n]) AS place
FROM (SELECT DISTINCT upload_id FROM daily_sheet_rows) u
LEFT JOIN $stripped_sheet_rows h ON h.kind = 'daily' AND h.row_no = 1 AND h.upload_id = u.upload_id,
    required, range(1, 21) r(n)
