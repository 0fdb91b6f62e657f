WITH points AS (
    SELECT storeid, devicetype, reading_time, min(devicestatus) AS status
    FROM ${device_instants}
    WHERE devicestatus IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY storeid, devicetype ORDER BY reading_time)
        - row_number() OVER (PARTITION BY storeid, devicetype, status ORDER BY reading_time) AS run
    FROM points
)
SELECT storeid, devicetype, min(reading_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY storeid, devicetype ORDER BY valid_from) AS valid_to,
    status AS devicestatus, count(*) AS instants
FROM runs
GROUP BY storeid, devicetype, status, run
