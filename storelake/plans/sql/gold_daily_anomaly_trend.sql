SELECT ordertime::DATE AS order_date, storeid_norm::BIGINT AS storeid,
    sum(anomalyflag_sales)::BIGINT AS anomaly_count, count(orderid) AS total_transactions,
    anomaly_count / nullif(total_transactions, 0) AS anomaly_rate
FROM fact_archive
GROUP BY 1, 2
