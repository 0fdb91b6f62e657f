SELECT DISTINCT s.orderid, s.storeid, s.ordertime, s.salesamount, r.devicetype,
    coalesce(r.devicestatus, 'UNKNOWN') AS devicestatus, r.anomalous::INTEGER AS anomalyflag_sales
FROM (SELECT * REPLACE (${iso_ordertime} AS ordertime) FROM sales_events) s
JOIN ${typed_readings} r ON s.storeid = r.storeid AND s.ordertime = r.reading_time
