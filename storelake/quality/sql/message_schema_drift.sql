WITH fields AS (
    SELECT DISTINCT ON (partition_id, sequence_no, key) key AS field_name, enqueued_at,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
        CASE key WHEN 'Quantity' THEN quantity WHEN 'UnitPrice' THEN unitprice
            WHEN 'SalesAmount' THEN salesamount WHEN 'Temperature' THEN temperature
            WHEN 'AnomalyFlag' THEN anomalyflag END AS number
    FROM (FROM ${decoded_messages} WHERE well_formed), json_each(decode(body))
)
SELECT field_name, json_type,
    CASE WHEN field_name IN ('Quantity', 'UnitPrice', 'SalesAmount', 'Temperature', 'AnomalyFlag')
            THEN if(number IS NULL AND json_type <> 'null', 'nulled', 'ok')
        WHEN field_name IN ('OrderID', 'CustomerID', 'Region', 'StoreID', 'Product', 'OrderTime',
            'DeviceType', 'DeviceStatus', 'AnomalyType')
            THEN if(json_type IN ('string', 'null'), 'ok', 'made_text')
        ELSE 'undeclared' END AS finding,
    count(*) AS messages, min(enqueued_at) AS first_seen_at, max(enqueued_at) AS last_seen_at
FROM fields
GROUP BY ALL
