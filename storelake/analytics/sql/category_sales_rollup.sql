SELECT
    CASE grouping(order_month, region, productcategory)
        WHEN 0 THEN 'category' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    order_month, region, productcategory, sum(sales_amount)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT orderid) AS distinct_orders
FROM (SELECT *, date_trunc('month', ordertime)::TIMESTAMP AS order_month FROM fact_archive)
GROUP BY ROLLUP (order_month, region, productcategory)
