-- The validated rows with the key under which the rulebook would list their inverter.
SELECT *, lower(trim(coalesce((
    SELECT arg_min(metadata_inverter_name, alias_id) FROM inverter_alias a
    WHERE is_active AND a.site_id = v.site_id
        AND lower(trim(raw_inverter_name, ' ')) = lower(trim(v.inverter_name, ' '))
), inverter_name), ' ')) AS inverter_key
FROM daily_validated_data v
