SELECT storeid, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
    count(*) FILTER (anomalous) AS anomalies, anomalies / readings AS anomaly_rate
FROM (
    SELECT storeid, anomalous,
        time_bucket(INTERVAL 15 MINUTE, reading_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM ${typed_readings}
    WHERE storeid IS NOT NULL AND reading_time IS NOT NULL
)
GROUP BY storeid, window_start
HAVING anomalies > 0
