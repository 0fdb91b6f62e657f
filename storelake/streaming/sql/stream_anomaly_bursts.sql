WITH marked AS (
    SELECT storeid, devicetype, reading_time,
        reading_time > lag(reading_time) OVER (PARTITION BY storeid ORDER BY reading_time)
            + INTERVAL 2 HOUR AS opens
    FROM ${typed_readings}
    WHERE anomalous AND storeid IS NOT NULL AND reading_time IS NOT NULL
)
SELECT storeid, min(reading_time) AS first_at, max(reading_time) AS last_at, count(*) AS anomalies,
    count(DISTINCT devicetype) AS device_types
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY storeid ORDER BY reading_time) AS burst
    FROM marked
)
GROUP BY storeid, burst
