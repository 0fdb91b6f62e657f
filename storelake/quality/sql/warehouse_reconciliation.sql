WITH feed AS (SELECT * FROM ${sales_clean} WHERE orderid IS NOT NULL),
booked AS (
    SELECT *
    FROM warehouse_orders
    WHERE orderid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY orderid ORDER BY updated_at DESC NULLS LAST, order_key DESC
    ) = 1
)
SELECT coalesce(f.orderid, w.orderid) AS orderid,
    CASE
        WHEN w.orderid IS NULL THEN 'feed_only'
        WHEN f.orderid IS NULL THEN 'warehouse_only'
        WHEN (f.salesamount IS NULL) <> (w.salesamount IS NULL)
            OR abs(f.salesamount - w.salesamount) > 0.005 THEN 'amount_differs'
        WHEN f.quantity IS DISTINCT FROM w.quantity THEN 'quantity_differs'
    END AS finding,
    f.salesamount AS feed_amount, w.salesamount AS warehouse_amount,
    f.quantity AS feed_quantity, w.quantity AS warehouse_quantity, w.order_key
FROM feed f
FULL JOIN booked w ON f.orderid = w.orderid
WHERE finding IS NOT NULL
