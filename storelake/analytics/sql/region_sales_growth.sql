WITH months AS (
    SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month, region,
        sum(sales_amount) AS sales
    FROM fact_archive
    GROUP BY ALL
)
SELECT m.order_month, m.region, m.sales::DOUBLE AS total_sales, p.sales::DOUBLE AS previous_sales,
    (m.sales - p.sales)::DOUBLE / nullif(abs(p.sales), 0)::DOUBLE AS growth,
    sum(m.sales) OVER (PARTITION BY m.region, year(m.order_month) ORDER BY m.order_month)::DOUBLE
        AS year_to_date_sales
FROM months m
LEFT JOIN months p
    ON p.region IS NOT DISTINCT FROM m.region AND p.order_month + INTERVAL 1 MONTH = m.order_month
