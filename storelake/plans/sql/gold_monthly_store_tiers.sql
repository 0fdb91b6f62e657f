SELECT order_month, storeid, sales AS total_sales,
    CASE WHEN sales_rank <= 0.2 THEN 'High' WHEN sales_rank <= 0.8 THEN 'Medium' ELSE 'Low' END
        AS performance_tier
FROM ${store_rank_and_norms}
