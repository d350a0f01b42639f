-- The accepted staged row that was sent last for each reading, and what storing it does.
SELECT r.*, site_id, IF(EXISTS (
    FROM daily_validated_data v
    WHERE v.site_name = r.site_name AND v.hw_id = r.hw_id
        AND v.inverter_name = r.inverter_name AND v.reading_date = r.reading_date
), 'updated', 'inserted') AS action
FROM raw_daily_staging r JOIN $acceptance_gate USING (staging_id)
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY site_name, hw_id, inverter_name, reading_date
    ORDER BY r.upload_id DESC, r.row_no DESC NULLS LAST, staging_id DESC
) = 1
