WITH all_sales AS (FROM sales_events UNION ALL FROM ${bronze_sales_stream_load}),
all_readings AS (FROM device_readings UNION ALL FROM ${records_of_lines})
SELECT *
FROM (
    WITH sales_events AS (FROM all_sales), device_readings AS (FROM all_readings)
    SELECT * FROM ${silver_fact_build}
)
