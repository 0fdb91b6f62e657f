SELECT orderid, customerid, storeid_norm::BIGINT AS storeid_norm, productcategory, region, quantity,
    unitprice, NULL::DECIMAL(12, 2) AS sales_amount, ordertime, devicetype, temperature,
    devicestatus, anomalyflag_sales, anomalytype, salesamount
FROM ${silver_fact_build}
