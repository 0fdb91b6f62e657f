SELECT o.storeid, o.devicetype, o.valid_from, o.valid_to, count(s.ordertime) AS order_count,
    coalesce(sum(${exact_salesamount}), 0)::DOUBLE AS total_sales
FROM ${device_status_history} o
LEFT JOIN ${sales_clean} s ON s.storeid = o.storeid
    AND s.ordertime >= o.valid_from AND s.ordertime < coalesce(o.valid_to, 'infinity')
WHERE o.devicestatus = 'FAIL'
GROUP BY ALL
