WITH s AS (SELECT *, ${store_number} AS store FROM ${sales_clean}),
r AS (SELECT *, ${store_number} AS store FROM ${readings_clean})
SELECT orderid, storeid, ordertime, salesamount,
    CASE
        WHEN storeid IS NULL THEN 'no_store'
        WHEN ordertime IS NULL THEN 'no_time'
        WHEN EXISTS (FROM r WHERE r.store = s.store AND r.ordertime = s.ordertime)
            THEN 'store_spelling'
        ELSE 'no_reading'
    END AS reason
FROM s
WHERE NOT EXISTS (FROM r WHERE r.storeid = s.storeid AND r.ordertime = s.ordertime)
