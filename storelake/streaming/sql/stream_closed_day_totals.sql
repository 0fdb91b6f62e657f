WITH earliest AS (
    SELECT *, ${iso_ordertime}::DATE AS order_date, ${exact_salesamount} AS amount,
        enqueued_at >= order_date + INTERVAL 48 HOUR AS late
    FROM ${decoded_messages}
    WHERE orderid IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY orderid ORDER BY enqueued_at, partition_id, sequence_no
    ) = 1
)
SELECT order_date, region, count(*) FILTER (NOT late) AS on_time_orders,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_sales,
    count(*) FILTER (late) AS late_orders,
    coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_sales
FROM earliest
WHERE order_date + INTERVAL 48 HOUR <= (SELECT max(enqueued_at) FROM sales_messages)
GROUP BY ALL
