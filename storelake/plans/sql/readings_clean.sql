SELECT * REPLACE (${iso_ordertime} AS ordertime), ordertime AS ordertime_text
FROM (
    SELECT *
    FROM (SELECT * REPLACE (coalesce(devicestatus, 'UNKNOWN') AS devicestatus) FROM device_readings)
    QUALIFY row_number() OVER (
        PARTITION BY orderid, devicetype, ordertime
        ORDER BY customerid, region, storeid, product, quantity, unitprice, salesamount,
            temperature, devicestatus, anomalyflag, anomalytype
    ) = 1
)
