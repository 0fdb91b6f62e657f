SELECT order_month, storeid, sales, anomalies,
    0.8 * sales_norm - 0.2 * anomalies_norm AS performance_score
FROM ${store_rank_and_norms}
