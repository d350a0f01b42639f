SELECT staging_id, upload_id, row_no, site_name, hw_id, inverter_name, reading_date,
    site_id IS NOT NULL AS passed, site_id,
    IF(passed, NULL, 'SITE_NOT_FOUND') AS issue_type,
    IF(passed, NULL, 'error') AS severity,
    IF(passed, NULL, 'Site ''' || coalesce(site_name, 'None') || ''' not found in sites table.')
        AS issue_message
FROM (
    SELECT *, (
        SELECT min(site_id) FROM sites s
        WHERE lower(regexp_replace(s.site_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            = lower(regexp_replace(r.site_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    ) AS site_id
    FROM raw_daily_staging r
)
