WITH RECURSIVE measured AS (
    SELECT *, median(celsius) OVER (PARTITION BY storeid, devicetype) AS usual
    FROM ${device_instants}
    WHERE celsius IS NOT NULL
), daily AS (
    SELECT storeid, devicetype, usual, reading_time::DATE AS reading_date,
        avg(celsius) AS mean_temperature,
        row_number() OVER (PARTITION BY storeid, devicetype ORDER BY reading_date) AS step
    FROM measured
    GROUP BY 1, 2, 3, 4
), walk AS (
    SELECT DISTINCT storeid, devicetype, 0::BIGINT AS step, 0::DOUBLE AS drift, 0 AS alarm
    FROM daily
    UNION ALL
    SELECT storeid, devicetype, step, if(total < 1e-9, 0, total), if(total > 10 + 1e-9, 1, 0)
    FROM (
        SELECT d.*, if(w.alarm = 1, 0, w.drift) + d.mean_temperature - d.usual - 1 AS total
        FROM walk w
        JOIN daily d ON (d.storeid, d.devicetype, d.step) = (w.storeid, w.devicetype, w.step + 1)
    )
)
SELECT storeid, devicetype, reading_date, mean_temperature, drift, alarm
FROM daily
JOIN walk USING (storeid, devicetype, step)
