SELECT validated_id, first(validated_id) OVER twins AS kept_validated_id,
    site_id, inverter_key, reading_date,
    readings IS DISTINCT FROM first(readings) OVER twins AS readings_differ
FROM (
    SELECT *,
        [idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
         vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6] AS readings
    FROM $keyed_validated_rows
    WHERE site_id IS NOT NULL
)
WINDOW twins AS (
    PARTITION BY site_id, lower(trim(hw_id, ' ')), inverter_key, reading_date
    ORDER BY source_upload_id DESC NULLS LAST, validated_id DESC
)
QUALIFY validated_id != kept_validated_id
