WITH measurements AS (
    SELECT DISTINCT storeid, devicetype, reading_time, celsius::DECIMAL(28, 6) AS degrees
    FROM ${device_instants}
    WHERE celsius IS NOT NULL
)
SELECT storeid, devicetype, reading_time, degrees::DOUBLE AS temperature,
    count(*) OVER past AS history_count, avg(degrees) OVER past::DOUBLE AS history_mean
FROM measurements
WINDOW past AS (
    PARTITION BY storeid, devicetype ORDER BY reading_time
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 2 AND (degrees - 8) * history_count > sum(degrees) OVER past
