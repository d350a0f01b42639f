WITH at_site AS (
    SELECT staging_id, inverter_name,
        (
            SELECT arg_min(site_id, alias_id) FROM site_alias
            WHERE is_active AND lower(trim(raw_site_name, ' ')) = lower(trim(r.site_name, ' '))
        ) AS alias_site,
        (
            SELECT min(site_id) FROM sites s
            WHERE lower(trim(s.site_name, ' ')) = lower(trim(r.site_name, ' '))
        ) AS named_site
    FROM raw_daily_staging r
),
at_inverter AS (
    SELECT *,
        (
            SELECT arg_min(metadata_inverter_name, alias_id) FROM inverter_alias a
            WHERE is_active AND a.site_id = coalesce(alias_site, named_site)
                AND lower(trim(raw_inverter_name, ' ')) = lower(trim(r.inverter_name, ' '))
        ) AS target,
        EXISTS (
            FROM $effective_rules m
            WHERE m.site_id = coalesce(alias_site, named_site)
                AND inverter_key = lower(trim(r.inverter_name, ' '))
        ) AS listed
    FROM at_site r
)
SELECT staging_id, coalesce(alias_site, named_site) AS site_id,
    CASE WHEN alias_site IS NOT NULL THEN 'alias'
        WHEN named_site IS NOT NULL THEN 'direct'
        ELSE 'none' END AS site_match,
    coalesce(target, inverter_name) AS resolved_inverter_name,
    CASE WHEN target IS NOT NULL THEN 'alias' WHEN listed THEN 'direct' ELSE 'none' END
        AS inverter_match
FROM at_inverter
