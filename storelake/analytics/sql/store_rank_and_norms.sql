WITH months AS (
    SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month,
        storeid_norm::BIGINT AS storeid, sum(sales_amount)::DOUBLE AS sales,
        sum(anomalyflag_sales)::BIGINT AS anomalies
    FROM fact_archive
    GROUP BY ALL
), ranked AS (
    SELECT *, percent_rank() OVER (peers ORDER BY sales DESC NULLS LAST) AS sales_rank,
        min(sales) OVER peers AS min_sales, max(sales) OVER peers AS max_sales,
        min(anomalies) OVER peers AS min_anomalies, max(anomalies) OVER peers AS max_anomalies
    FROM months
    WINDOW peers AS (PARTITION BY order_month)
)
SELECT *,
    if(min_sales = max_sales, 1, (sales - min_sales) / (max_sales - min_sales)) AS sales_norm,
    if(
        min_anomalies = max_anomalies, 0,
        (anomalies - min_anomalies) / (max_anomalies - min_anomalies)
    ) AS anomalies_norm
FROM ranked
