WITH instants AS (
    SELECT DISTINCT storeid, devicetype, reading_time
    FROM ${typed_readings}
    WHERE storeid IS NOT NULL AND devicetype IS NOT NULL AND reading_time IS NOT NULL
), days AS (
    SELECT reading_time::DATE AS day, max(reading_time) AS last FROM instants GROUP BY ALL
), feed_end AS (
    SELECT max(own.last) FROM days own JOIN days other ON abs(own.day - other.day) BETWEEN 1 AND 7
), silences AS (
    SELECT storeid, devicetype, reading_time + INTERVAL 24 HOURS AS valid_from,
        lead(reading_time) OVER (PARTITION BY storeid, devicetype ORDER BY reading_time) AS valid_to
    FROM instants
    QUALIFY valid_from < least(valid_to, (FROM feed_end))
)
SELECT p.*, count(s.ordertime) AS order_count,
    coalesce(sum(${exact_salesamount}), 0)::DOUBLE AS total_sales
FROM silences p LEFT JOIN ${sales_clean} s
    ON s.storeid = p.storeid AND s.ordertime >= valid_from
    AND s.ordertime < coalesce(valid_to, 'infinity')
GROUP BY ALL
