SELECT type_filter, anomalies_only,
    count(site_name) AS total_strings, count(*) FILTER (is_anomaly) AS anomalies,
    count(DISTINCT site_name) AS sites_shown, avg(deviation_percent) AS avg_deviation
FROM (
    FROM (VALUES ('All'), ('Current'), ('Voltage')) t(type_filter),
        (VALUES (false), (true)) a(anomalies_only)
)
LEFT JOIN $string_monitoring
    ON type_filter IN ('All', measurement_type) AND (is_anomaly OR NOT anomalies_only)
GROUP BY ALL
