WITH stores AS (
    SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month, region,
        storeid_norm AS storeid, sum(sales_amount) AS sales,
        sum(sales) OVER (PARTITION BY order_month, region) AS region_sales
    FROM fact_archive
    GROUP BY 1, 2, 3
)
SELECT order_month, region,
    row_number() OVER (PARTITION BY order_month, region ORDER BY sales DESC, storeid)::INT AS place,
    storeid, sales::DOUBLE AS total_sales,
    sales::DOUBLE / nullif(region_sales, 0)::DOUBLE AS region_share
FROM stores
WHERE storeid IS NOT NULL AND sales IS NOT NULL
QUALIFY place <= 5
