WITH RECURSIVE mentions AS (
    SELECT orderid, customerid FROM sales_events WHERE customerid <> ''
    UNION ALL
    SELECT orderid, customerid FROM warehouse_orders WHERE customerid <> ''
), links AS (
    SELECT DISTINCT a.customerid AS here, b.customerid AS there
    FROM mentions a
    JOIN mentions b USING (orderid)
    WHERE orderid <> ''
), reached AS (
    SELECT customerid, customerid AS other FROM mentions
    UNION
    SELECT customerid, there FROM reached JOIN links ON other = here
)
SELECT customerid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customerid
