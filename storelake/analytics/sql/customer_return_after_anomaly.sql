WITH visit AS (
    SELECT customerid, ordertime::DATE AS day, max(if(anomalyflag_sales = 1, 1, 0)) AS had_anomaly
    FROM fact_archive
    WHERE customerid <> ''
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        FROM visit later
        WHERE later.customerid = v.customerid AND later.day - v.day BETWEEN 1 AND 30
    ) AS came_back
    FROM visit v
    WHERE day + 30 <= (SELECT max(ordertime)::DATE FROM fact_archive)
)
SELECT date_trunc('month', day)::TIMESTAMP AS order_month, had_anomaly, count(*) AS visits,
    count(*) FILTER (came_back) AS returned, returned / visits AS return_rate
FROM judged
GROUP BY 1, 2
