SELECT * REPLACE (${iso_ordertime} AS ordertime)
FROM (
    SELECT *
    FROM (SELECT * REPLACE (coalesce(product, 'Unknown') AS product) FROM sales_events)
    QUALIFY row_number() OVER (
        PARTITION BY orderid
        ORDER BY customerid, region, storeid, product, quantity, unitprice, salesamount, ordertime,
            devicetype, temperature, devicestatus, anomalyflag, anomalytype
    ) = 1
)
