SELECT threshold, count(*) AS visits,
    count(*) FILTER (alarm AND faulty) AS faults_caught,
    count(*) FILTER (faulty AND NOT alarm) AS faults_missed,
    count(*) FILTER (alarm AND NOT faulty) AS false_alarms,
    faults_caught / nullif(faults_caught + false_alarms, 0) AS "precision",
    faults_caught / nullif(faults_caught + faults_missed, 0) AS recall
FROM (
    SELECT bound::DOUBLE AS threshold, round(deviation, 4) <= bound AS alarm,
        finding NOT IN ('by_design', 'no_fault') AS faulty
    FROM $string_readings JOIN $crew_findings USING (hw_id, reading_date, string_number),
        unnest([-2, -4, -6, -8, -10, -12, -15, -20, -30]) t(bound)
    WHERE validated_id IN (
        SELECT max(validated_id) FROM daily_validated_data GROUP BY hw_id, reading_date
    )
)
GROUP BY threshold
