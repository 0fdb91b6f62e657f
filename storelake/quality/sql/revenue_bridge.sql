WITH stages AS (
    SELECT 'landed' AS stage, region, ${iso_ordertime} AS ordertime, salesamount FROM sales_events
    UNION ALL
    SELECT 'cleaned', region, ordertime, salesamount FROM ${sales_clean}
    UNION ALL
    SELECT 'matched', region, ordertime, salesamount
    FROM ${sales_clean} SEMI JOIN ${readings_clean} USING (storeid, ordertime)
    UNION ALL
    SELECT 'reported', region, ordertime, salesamount FROM ${silver_fact_build}
)
SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month, region,
    count(*) FILTER (stage = 'landed') AS landed_rows,
    coalesce(sum(amount) FILTER (stage = 'landed'), 0)::DOUBLE AS landed_sales,
    count(*) FILTER (stage = 'cleaned') AS cleaned_rows,
    coalesce(sum(amount) FILTER (stage = 'cleaned'), 0)::DOUBLE AS cleaned_sales,
    count(*) FILTER (stage = 'matched') AS matched_rows,
    coalesce(sum(amount) FILTER (stage = 'matched'), 0)::DOUBLE AS matched_sales,
    count(*) FILTER (stage = 'reported') AS reported_rows,
    coalesce(sum(amount) FILTER (stage = 'reported'), 0)::DOUBLE AS reported_sales
FROM (SELECT *, ${exact_salesamount} AS amount FROM stages)
GROUP BY ALL
