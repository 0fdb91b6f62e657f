SELECT * REPLACE (nullif(region, '') AS region) FROM sales_events
