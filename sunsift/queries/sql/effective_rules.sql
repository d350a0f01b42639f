-- The rule that counts for each site, inverter key and tracker.
SELECT *, lower(trim(inverter_name, ' ')) AS inverter_key
FROM metadata_rulebook
WHERE metadata_id IN (
    SELECT min(metadata_id) FROM metadata_rulebook
    GROUP BY site_id, lower(trim(inverter_name, ' ')), mppt_no
)
