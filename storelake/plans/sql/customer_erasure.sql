WITH stored AS (
    SELECT 'sales' AS table_name, customerid, orderid, NULL AS amount FROM sales_events
    UNION ALL SELECT 'device', customerid, orderid, NULL FROM device_readings
    UNION ALL SELECT 'warehouse', customerid, orderid, NULL FROM warehouse_orders
    UNION ALL
    SELECT unnest(['fact', 'by_region', 'clustered']), customerid, orderid, ${exact_salesamount}
    FROM ${silver_fact_build}
), requested AS (
    SELECT DISTINCT ${customer_spelling} AS spelling FROM erasure_requests
)
SELECT table_name, CASE WHEN spelling IS NULL THEN customerid END AS customerid,
    count(*) AS row_count, count(DISTINCT orderid) AS distinct_orders,
    sum(amount)::DOUBLE AS total_sales
FROM stored LEFT JOIN requested ON spelling = ${customer_spelling} AND spelling <> ''
GROUP BY ALL
