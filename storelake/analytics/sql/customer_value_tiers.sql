SELECT customerid, count(*) AS order_count, sum(amount)::DOUBLE AS total_spend,
    max(latest) AS last_order_at, percent_rank() OVER (ORDER BY sum(amount) DESC) AS spend_rank,
    CASE WHEN spend_rank <= 0.2 THEN 'High' WHEN spend_rank <= 0.8 THEN 'Medium' ELSE 'Low' END
        AS value_tier
FROM (
    SELECT customerid, orderid, coalesce(max(sales_amount), 0) AS amount, max(ordertime) AS latest
    FROM fact_archive
    WHERE customerid <> '' AND orderid <> ''
    GROUP BY ALL
)
GROUP BY customerid
