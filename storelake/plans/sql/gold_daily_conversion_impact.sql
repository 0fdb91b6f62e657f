SELECT ordertime::DATE AS order_date, storeid_norm::BIGINT AS storeid,
    count(*) FILTER (anomalyflag_sales = 1) AS anomaly_orders, count(orderid) AS total_orders,
    total_orders - anomaly_orders AS successful_orders,
    successful_orders / nullif(total_orders, 0) AS success_rate,
    if(anomaly_orders > 0, 1, 0) AS had_anomaly_day
FROM fact_archive
GROUP BY 1, 2
