WITH s AS ${sales_clean},
counted AS (
    SELECT storeid, devicetype, ${flag_number} = 1 AS anomalous,
        (SELECT count(*) FROM s WHERE s.storeid = r.storeid AND s.ordertime = r.ordertime) AS sales
    FROM ${readings_clean} r
)
SELECT storeid, devicetype, count(*) AS readings, count(*) FILTER (sales = 0) AS unmatched_readings,
    count(*) FILTER (sales > 1) AS shared_readings, count(*) FILTER (anomalous) AS anomalies,
    count(*) FILTER (anomalous AND sales = 0) AS lost_anomalies
FROM counted
GROUP BY ALL
