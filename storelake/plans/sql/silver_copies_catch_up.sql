SELECT table_name, facts.* REPLACE (nullif(region, '') AS region) RENAME (storeid_norm AS storeid),
    CASE WHEN table_name = 'clustered' THEN ordertime::DATE END AS order_date
FROM ${silver_incremental_merge} AS facts, (VALUES ('by_region'), ('clustered')) AS copies(table_name)
