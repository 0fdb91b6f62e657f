SELECT orderid, storeid, product, unitprice, ordertime,
    round(median(unitprice) OVER (PARTITION BY date_trunc('month', ordertime), product), 7)
        AS median_price,
    CASE
        WHEN unitprice > 2 * median_price THEN 'too_high'
        WHEN 2 * unitprice < median_price THEN 'too_low'
    END AS finding
FROM ${sales_clean}
WHERE isfinite(unitprice) AND ordertime IS NOT NULL
QUALIFY median_price > 0 AND finding IS NOT NULL
