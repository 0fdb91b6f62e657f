-- Every row of sales_messages with its record's fields.
WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(decode(body)) AND regexp_matches(decode(body), '^\s*\{')
        THEN decode(body) END AS doc
    FROM sales_messages
)
SELECT
    doc ->> 'OrderID' AS orderid,
    doc ->> 'CustomerID' AS customerid,
    doc ->> 'Region' AS region,
    doc ->> 'StoreID' AS storeid,
    doc ->> 'Product' AS product,
    CASE WHEN json_type(doc, 'Quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'Quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(doc, 'UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'UnitPrice' AS DOUBLE) END AS unitprice,
    CASE WHEN json_type(doc, 'SalesAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'SalesAmount' AS DOUBLE) END AS salesamount,
    doc ->> 'OrderTime' AS ordertime,
    doc ->> 'DeviceType' AS devicetype,
    CASE WHEN json_type(doc, 'Temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'Temperature' AS DOUBLE) END AS temperature,
    doc ->> 'DeviceStatus' AS devicestatus,
    CASE WHEN json_type(doc, 'AnomalyFlag') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'AnomalyFlag' AS INTEGER) END AS anomalyflag,
    doc ->> 'AnomalyType' AS anomalytype,
    partition_id, sequence_no, enqueued_at, body, doc IS NOT NULL AS well_formed
FROM objects
