WITH replayed AS MATERIALIZED (
    SELECT raw_history_id AS staging_id, upload_id, row_no,
        site_name, hw_id, inverter_name, reading_date,
        idc_total, idc_1, idc_2, idc_3, idc_4, idc_5, idc_6,
        vdc_avg, vdc_1, vdc_2, vdc_3, vdc_4, vdc_5, vdc_6
    FROM raw_daily_history ANTI JOIN raw_daily_staging USING (upload_id)
    WHERE upload_id IS NOT NULL
),
judged AS (
    WITH raw_daily_staging AS (FROM replayed),
    counts AS (
        SELECT staging_id, count_if(severity = 'error') AS errors,
            count_if(severity = 'warning') AS warnings
        FROM $validate_uploads GROUP BY ALL
    )
    SELECT staging_id, site_id, accepted, errors, warnings
    FROM $acceptance_gate LEFT JOIN counts USING (staging_id)
),
stored AS (
    SELECT site_name, hw_id, inverter_name, reading_date, true AS is_stored,
        first(source_upload_id ORDER BY validated_id DESC) AS source_upload_id
    FROM daily_validated_data GROUP BY ALL
)
SELECT staging_id AS raw_history_id, upload_id, row_no, site_id,
    site_name, hw_id, inverter_name, reading_date,
    coalesce(errors, 0)::BIGINT AS error_count, coalesce(warnings, 0)::BIGINT AS warning_count,
    CASE WHEN NOT accepted THEN 'rejected'
        WHEN row_number() OVER (
            PARTITION BY accepted, site_name, hw_id, inverter_name, reading_date
            ORDER BY upload_id DESC, row_no DESC NULLS LAST, staging_id DESC
        ) > 1 THEN 'superseded'
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN source_upload_id < upload_id THEN 'updated'
        ELSE 'kept' END AS outcome
FROM replayed JOIN judged USING (staging_id)
LEFT JOIN stored USING (site_name, hw_id, inverter_name, reading_date)
