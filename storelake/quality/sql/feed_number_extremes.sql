WITH sold AS (
    UNPIVOT (SELECT unitprice, salesamount, temperature FROM sales_events)
    ON COLUMNS(*) INTO NAME measure VALUE value
), measured AS (
    UNPIVOT (SELECT unitprice, salesamount, temperature FROM device_readings)
    ON COLUMNS(*) INTO NAME measure VALUE temperature
)
SELECT feed, measure, count(*) AS value_count, min(value) AS lowest, max(value) AS highest,
    count(*) FILTER (abs(value) >= 1e22) AS oversized
FROM (
    SELECT 'sales' AS feed, * FROM sold
    UNION ALL SELECT 'device', measure, ${temperature_number} FROM measured
)
WHERE isfinite(value)
GROUP BY ALL
