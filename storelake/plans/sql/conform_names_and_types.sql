SELECT *, ordertime::DATE AS order_date, date_trunc('month', ordertime)::TIMESTAMP AS order_month
FROM (
    SELECT 'fact_archive' AS source_table, orderid, storeid_norm::VARCHAR AS storeid, quantity,
        sales_amount::DOUBLE AS salesamount, ordertime
    FROM fact_archive
    UNION ALL
    SELECT 'device_readings', orderid, storeid,
        if(regexp_full_match(quantity, ' *[+-]?\d+ *'), try_cast(quantity AS INTEGER), NULL),
        CASE WHEN regexp_full_match(salesamount, ${number_pattern})
            AND isfinite(try_cast(salesamount AS DOUBLE))
        THEN try_cast(salesamount AS DOUBLE) END,
        ${iso_ordertime}
    FROM device_readings
)
