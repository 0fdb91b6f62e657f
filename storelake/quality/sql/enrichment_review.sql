SELECT 'store' AS rule_name, storeid AS raw_value, ${store_number}::VARCHAR AS derived_value,
    count(*) AS row_count
FROM sales_events
GROUP BY storeid
UNION ALL
SELECT 'category', product, ${product_category}, count(*) FROM sales_events GROUP BY product
UNION ALL
SELECT 'flag', anomalyflag, if(${flag_number} = 1, '1', '0'), count(*)
FROM device_readings
GROUP BY anomalyflag
