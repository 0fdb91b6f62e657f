SELECT ordertime::DATE AS order_date, region, sum(sales_amount)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT orderid) AS distinct_orders
FROM fact_archive
GROUP BY ALL
