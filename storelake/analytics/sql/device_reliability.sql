WITH points AS (
    SELECT storeid, devicetype, epoch_us(reading_time) AS micros,
        bool_or(devicestatus = 'FAIL') AS down
    FROM ${device_instants}
    WHERE devicestatus IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT *, lag(down, 1, false) OVER w AS was_down,
        least(lead(micros, 1, micros) OVER w - micros, 86400000000) AS duration
    FROM points
    WINDOW w AS (PARTITION BY storeid, devicetype ORDER BY micros)
)
SELECT storeid, devicetype, count(*) FILTER (down AND NOT was_down) AS failures,
    sum(duration) / 1e6 AS observed_seconds,
    coalesce(sum(duration) FILTER (down), 0) / 1e6 AS down_seconds,
    down_seconds / nullif(failures, 0) AS mean_repair_seconds,
    1 - down_seconds / nullif(observed_seconds, 0) AS availability
FROM states
GROUP BY storeid, devicetype
