SELECT storeid, count(*) FILTER (hit) AS anomaly_days, count(*) FILTER (NOT hit) AS normal_days,
    avg(sales) FILTER (hit)::DOUBLE AS anomaly_day_sales,
    avg(sales) FILTER (NOT hit)::DOUBLE AS normal_day_sales,
    anomaly_day_sales / nullif(normal_day_sales, 0) AS sales_ratio
FROM (
    SELECT storeid_norm AS storeid, ordertime::DATE, coalesce(sum(sales_amount), 0) AS sales,
        bool_or(anomalyflag_sales = 1) AS hit
    FROM fact_archive
    GROUP BY ALL
)
GROUP BY storeid
