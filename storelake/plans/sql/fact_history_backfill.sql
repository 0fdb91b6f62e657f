SELECT * EXCLUDE (origin) RENAME (storeid_norm AS storeid),
    date_trunc('month', ordertime)::TIMESTAMP AS order_month, origin
FROM (
    SELECT *, 'current' AS origin FROM ${silver_fact_build}
    UNION ALL
    SELECT *, 'archive' FROM fact_archive
)
