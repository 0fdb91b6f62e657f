WITH tiers AS (
    SELECT order_month, storeid, performance_tier,
        list_position(['Low', 'Medium', 'High'], performance_tier) AS height,
        year(order_month) * 12 + month(order_month)
            - row_number() OVER (PARTITION BY storeid, performance_tier ORDER BY order_month) AS run
    FROM ${gold_monthly_store_tiers}
    WHERE storeid IS NOT NULL
)
SELECT t.order_month, t.storeid, t.performance_tier, p.performance_tier AS previous_tier,
    CASE sign(t.height - p.height)
        WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'new'
    END AS tier_move,
    row_number() OVER (PARTITION BY t.storeid, t.height, t.run ORDER BY t.order_month)::INTEGER
        AS months_in_tier
FROM tiers t
LEFT JOIN tiers p ON p.storeid = t.storeid AND p.order_month + INTERVAL 1 MONTH = t.order_month
