SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month, devicetype, anomalytype,
    count(*) AS anomaly_count, count(DISTINCT storeid_norm) AS stores,
    sum(sales_amount)::DOUBLE AS affected_sales,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS month_share
FROM fact_archive
WHERE anomalyflag_sales = 1
GROUP BY 1, 2, 3
