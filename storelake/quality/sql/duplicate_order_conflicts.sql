WITH counts AS (
    SELECT orderid, count(*) AS copies, count(DISTINCT sale) AS versions
    FROM sales_events sale
    GROUP BY orderid
    HAVING copies > 1
), variety AS (
    SELECT orderid, count(DISTINCT [COLUMNS(* EXCLUDE orderid)]) FROM sales_events GROUP BY orderid
)
SELECT counts.*,
    coalesce(array_to_string([
        name FOR name IN json_keys(to_json(variety))[2:] IF (to_json(variety) ->> name) <> '1'
    ], ','), '') AS differing_columns
FROM counts
JOIN variety ON counts.orderid IS NOT DISTINCT FROM variety.orderid
