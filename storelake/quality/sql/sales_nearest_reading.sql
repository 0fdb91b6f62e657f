WITH s AS (SELECT *, ${store_number} AS storeid_norm FROM ${sales_clean}),
r AS (
    SELECT *, ${store_number} AS storeid_norm, if(${flag_number} = 1, 1, 0) AS flag
    FROM ${readings_clean}
)
SELECT s.orderid, s.storeid_norm, s.ordertime, s.salesamount, r.ordertime AS reading_time,
    r.devicetype, r.flag AS anomalyflag_sales
FROM s
LEFT JOIN r ON s.storeid_norm = r.storeid_norm
    AND r.ordertime BETWEEN s.ordertime - INTERVAL 60 SECOND AND s.ordertime + INTERVAL 60 SECOND
QUALIFY row_number() OVER (
    PARTITION BY s.orderid
    ORDER BY abs(epoch_us(r.ordertime) - epoch_us(s.ordertime)), r.ordertime, r.flag DESC,
        r.devicetype
) = 1
