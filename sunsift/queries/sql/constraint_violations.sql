SELECT 'sites' AS table_name, 'required' AS kind, 'site_name' AS column_names,
    count(*) - count(site_name) AS violating_rows
FROM sites
UNION ALL
SELECT 'sites', 'unique', 'site_name', count(site_name) - count(DISTINCT site_name) FROM sites
UNION ALL
SELECT 'sites', 'unique', 'site_code', count(site_code) - count(DISTINCT site_code) FROM sites
UNION ALL
SELECT 'metadata_rulebook', unnest(['required', 'unique']), 'site_id, inverter_name, mppt_no',
    unnest([count(*) - count(k), count(k) - count(DISTINCT k)])
FROM (SELECT site_id || '/' || mppt_no || '/' || inverter_name AS k FROM metadata_rulebook)
UNION ALL
SELECT 'site_alias', 'required', 'raw_site_name, site_id',
    count(*) - count(raw_site_name || site_id)
FROM site_alias
UNION ALL
SELECT 'site_alias', 'unique', 'raw_site_name',
    count(raw_site_name) - count(DISTINCT raw_site_name)
FROM site_alias
UNION ALL
SELECT 'inverter_alias', 'required', 'site_id, raw_inverter_name, metadata_inverter_name',
    count(*) - count(site_id || raw_inverter_name || metadata_inverter_name)
FROM inverter_alias
UNION ALL
SELECT 'inverter_alias', 'unique', 'site_id, raw_inverter_name', count(k) - count(DISTINCT k)
FROM (SELECT site_id || '/' || raw_inverter_name AS k FROM inverter_alias)
UNION ALL
SELECT 'validation_rule_config', 'required', 'rule_name, severity',
    count(*) - count(rule_name || severity)
FROM validation_rule_config
UNION ALL
SELECT 'validation_rule_config', 'unique', 'rule_name', count(rule_name) - count(DISTINCT rule_name)
FROM validation_rule_config
UNION ALL
SELECT 'upload_batch', 'required', 'file_name, file_type', count(*) - count(file_name || file_type)
FROM upload_batch
UNION ALL
SELECT 'raw_daily_history', 'unique', 'upload_id, row_no', count(k) - count(DISTINCT k)
FROM (SELECT upload_id || '/' || row_no AS k FROM raw_daily_history)
UNION ALL
SELECT 'daily_validated_data', unnest(['required', 'unique']),
    'site_name, hw_id, inverter_name, reading_date',
    unnest([count(*) - count(k), count(k) - count(DISTINCT k)])
FROM (
    SELECT md5(site_name) || md5(hw_id) || md5(inverter_name) || reading_date AS k
    FROM daily_validated_data
)
