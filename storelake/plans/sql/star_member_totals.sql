-- The members of the star schema, without their keys.
WITH facts AS (
    SELECT 'archive' AS load, *, sales_amount::DOUBLE AS salesamount FROM fact_archive
    UNION ALL BY NAME SELECT 'current' AS load, * FROM ${silver_fact_build}
), uses AS (
    SELECT unnest(['store', 'customer', 'region', 'category', 'device_type']) AS dimension,
        unnest([storeid_norm::VARCHAR, customerid, region, productcategory, devicetype])
            AS member_value,
        load, ${exact_salesamount} AS amount
    FROM facts
)
SELECT dimension, member_value, min(load) AS first_load, count(*) AS fact_rows,
    sum(amount)::DOUBLE AS total_sales
FROM uses
GROUP BY ALL
