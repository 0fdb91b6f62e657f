SELECT s.orderid, s.customerid, s.storeid_norm, s.productcategory, s.region, s.quantity,
    s.unitprice, s.salesamount, s.ordertime, r.devicetype, r.temperature, r.devicestatus,
    r.anomalyflag_sales, r.anomalytype
FROM (
    SELECT *, ${store_number} AS storeid_norm, ${product_category} AS productcategory
    FROM ${sales_clean}
) s
JOIN (SELECT *, if(${flag_number} = 1, 1, 0) AS anomalyflag_sales FROM ${readings_clean}) r
    ON s.storeid = r.storeid AND s.ordertime = r.ordertime
