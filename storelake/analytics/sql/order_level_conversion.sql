SELECT order_date, storeid, count(*) AS total_orders, count(*) FILTER (hit) AS affected_orders,
    count(*) FILTER (NOT hit) / count(*) AS success_rate, sum(amount)::DOUBLE AS total_sales,
    coalesce(sum(amount) FILTER (hit), 0)::DOUBLE AS affected_sales
FROM (
    SELECT ordertime::DATE AS order_date, storeid_norm AS storeid, orderid,
        coalesce(max(sales_amount), 0) AS amount, bool_or(anomalyflag_sales = 1) AS hit
    FROM fact_archive
    WHERE orderid IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
