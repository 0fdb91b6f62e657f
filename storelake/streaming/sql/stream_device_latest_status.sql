SELECT storeid, devicetype, max(reading_time) AS last_seen_at,
    first(status ORDER BY reading_time DESC, status) AS devicestatus,
    max(reading_time) FILTER (anomalous) AS last_anomaly_at, count(*) AS readings
FROM (SELECT *, coalesce(devicestatus, 'UNKNOWN') AS status FROM ${device_instants})
GROUP BY storeid, devicetype
