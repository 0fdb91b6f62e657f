SELECT order_date, storeid, sum(anomaly_count) OVER store::BIGINT AS anomalies_7d,
    sum(total_transactions) OVER store::BIGINT AS transactions_7d,
    anomalies_7d / nullif(transactions_7d, 0) AS anomaly_rate_7d,
    sum(anomaly_count) OVER everyone / nullif(sum(total_transactions) OVER everyone, 0)
        AS chain_rate_7d
FROM ${gold_daily_anomaly_trend}
WINDOW store AS (PARTITION BY storeid ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING),
    everyone AS (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING)
