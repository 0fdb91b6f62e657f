WITH paired AS (
    SELECT r.storeid, r.devicetype, (epoch_us(r.ordertime) - epoch_us(s.ordertime)) / 1e6 AS seconds
    FROM ${readings_clean} r JOIN ${sales_clean} s USING (orderid)
    WHERE orderid <> ''
)
SELECT storeid, devicetype, count(*) AS readings,
    count(*) FILTER (seconds < 0) AS early_readings,
    count(*) FILTER (seconds > 0) AS late_readings,
    count(*) FILTER (seconds <> 0) / count(*) AS off_share,
    min(seconds) AS min_offset_seconds,
    max(seconds) AS max_offset_seconds
FROM paired
WHERE storeid IS NOT NULL AND devicetype IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
