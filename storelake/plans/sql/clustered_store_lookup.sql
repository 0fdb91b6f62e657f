SELECT ordertime::DATE AS order_date, count(*) AS row_count,
    count(DISTINCT orderid) AS distinct_orders, sum(anomalyflag_sales)::BIGINT AS anomaly_count,
    sum(${exact_salesamount})::DOUBLE AS total_sales
FROM ${silver_fact_build}
WHERE region = 'North' AND storeid_norm = 1 AND productcategory = 'Electronics'
    AND ordertime::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
GROUP BY ALL
