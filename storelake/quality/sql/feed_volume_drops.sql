WITH located AS (
    SELECT 'sales' AS feed, ${store_number} AS store, ${iso_ordertime}::DATE AS day
    FROM sales_events
    UNION ALL
    SELECT 'device', ${store_number}, ${iso_ordertime}::DATE FROM device_readings
), all_counts AS (
    SELECT *, count(*) AS n FROM located WHERE store IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT * FROM all_counts own WHERE EXISTS (
        FROM all_counts other WHERE other.feed = own.feed AND abs(other.day - own.day) BETWEEN 1 AND 7
    )
), due AS (
    SELECT DISTINCT feed, store, day + unnest([7, 14, 21, 28]) AS day FROM counts
), compared AS (
    SELECT feed, store AS storeid, due.day AS order_date,
        coalesce(sum(n) FILTER (counts.day = due.day), 0)::BIGINT AS row_count,
        sum(n) FILTER (due.day - counts.day IN (7, 14, 21, 28))
            / least(4, (due.day - min(counts.day)) // 7) AS usual_rows
    FROM due JOIN counts USING (feed, store)
    GROUP BY feed, store, due.day
)
SELECT * FROM compared
WHERE usual_rows >= 5 AND row_count < usual_rows / 4
    AND order_date <= (SELECT max(day) FROM counts WHERE counts.feed = compared.feed)
