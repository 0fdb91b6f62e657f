SELECT storeid, min(day) AS first_date, max(day) AS last_date,
    count(DISTINCT day)::INTEGER AS streak_days, count(*) AS anomaly_count
FROM (
    SELECT storeid_norm AS storeid, ordertime::DATE AS day,
        day - dense_rank() OVER (PARTITION BY storeid_norm ORDER BY day)::INTEGER AS streak
    FROM fact_archive
    WHERE anomalyflag_sales = 1 AND storeid_norm IS NOT NULL
)
GROUP BY storeid, streak
