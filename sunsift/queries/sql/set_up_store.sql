WITH defaults(rule_name, severity, description) AS (VALUES
    ('SITE_NOT_FOUND', 'error', 'Site from raw daily file is not found in sites or site_alias.'),
    ('INVERTER_NOT_FOUND', 'error',
        'Inverter from raw daily file is not found in metadata or inverter_alias.'),
    ('MISSING_DATE', 'error', 'Reading date is missing or invalid.'),
    ('MISSING_REQUIRED_VALUE', 'error', 'Important required raw value is missing.'),
    ('NEGATIVE_VALUE', 'error', 'IDC or VDC value is negative.'),
    ('VDC_OUT_OF_RANGE', 'warning', 'VDC value is outside MPPT voltage range.')
)
SELECT rule_name, severity, is_active, description, false AS seeded FROM validation_rule_config
UNION ALL
SELECT rule_name, severity, true, description, true
FROM defaults ANTI JOIN validation_rule_config USING (rule_name)
