WITH newest AS (
    FROM raw_daily_staging
    WHERE upload_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_name, hw_id, inverter_name, reading_date
        ORDER BY upload_id DESC, row_no DESC NULLS LAST, staging_id DESC
    ) = 1
),
new_values AS (
    FROM newest UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS('^[iv]dc_')))
),
old_values AS (
    FROM daily_validated_data
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS('^[iv]dc_')))
)
SELECT validated_id, column_name, staging_id, upload_id, old_value, new_value
FROM old_values JOIN new_values USING (site_name, hw_id, inverter_name, reading_date, column_name)
WHERE old_value IS DISTINCT FROM new_value
