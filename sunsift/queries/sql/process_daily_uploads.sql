WITH issues AS MATERIALIZED $validate_uploads,
copied AS MATERIALIZED (FROM $history_insert_ignore WHERE staging_id IS NOT NULL),
accepted_keys AS MATERIALIZED (
    SELECT DISTINCT r.upload_id, site_name, hw_id, inverter_name, reading_date
    FROM raw_daily_staging r JOIN $acceptance_gate USING (staging_id)
    WHERE accepted
)
SELECT *, IF(error_count > 0, 'completed_with_errors', 'completed') AS status,
    format(
        'Processed rows={}, inserted/updated validated={}, errors={}, warnings={}',
        staging_rows, validated_rows, error_count, warning_count
    ) AS remarks
FROM (
    SELECT upload_id, count(*) AS staging_rows,
        (SELECT count(*) FROM copied WHERE upload_id = u.upload_id) AS raw_history_rows,
        (SELECT count(*) FROM issues WHERE upload_id = u.upload_id AND severity = 'error')
            AS error_count,
        (SELECT count(*) FROM issues WHERE upload_id = u.upload_id AND severity = 'warning')
            AS warning_count,
        (SELECT count(*) FROM accepted_keys WHERE upload_id = u.upload_id) AS validated_rows
    FROM raw_daily_staging u
    WHERE upload_id IS NOT NULL
    GROUP BY upload_id
)
