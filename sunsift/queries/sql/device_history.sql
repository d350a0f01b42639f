WITH days AS (
    SELECT site_id, lower(trim(inverter_name, ' ')) AS inverter_key, reading_date,
        arg_max(hw_id, validated_id) AS hw_id
    FROM daily_validated_data
    WHERE site_id IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT site_id, inverter_key, min(reading_date) AS first_date, max(reading_date) AS last_date,
        hw_id, count(*) AS days_reported
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, inverter_key ORDER BY reading_date)
            - row_number() OVER (PARTITION BY site_id, inverter_key, hw_id ORDER BY reading_date)
            AS run
        FROM days
    )
    GROUP BY site_id, inverter_key, hw_id, run
)
SELECT *, lag(hw_id) OVER in_time AS previous_hw_id, lead(hw_id) OVER in_time IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY site_id, inverter_key ORDER BY first_date)
