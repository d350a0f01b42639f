SELECT site_id, dc_kw, count(metadata_id) AS rule_count,
    sum(dc_load_kw)::DECIMAL(22, 2) AS rulebook_kw,
    (rulebook_kw - dc_kw)::DECIMAL(23, 2) AS gap_kw,
    count(*) FILTER (strings_per_mppt::BIGINT * modules_per_string != total_modules)
        AS inconsistent_rules
FROM sites LEFT JOIN $effective_rules USING (site_id)
GROUP BY site_id, dc_kw
