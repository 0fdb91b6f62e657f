SELECT table_name, order_date, order_month, region, storeid,
    * EXCLUDE (table_name, order_date, order_month, region, storeid)
FROM (
    SELECT 'daily_sales_by_region' AS table_name, * FROM ${gold_daily_sales_by_region}
    UNION ALL BY NAME
    SELECT 'monthly_sales_by_region' AS table_name, * FROM ${gold_monthly_sales_by_region}
    UNION ALL BY NAME
    SELECT 'daily_anomaly_trend_by_store' AS table_name, * FROM ${gold_daily_anomaly_trend}
    UNION ALL BY NAME
    SELECT 'daily_conversion_impact_by_store' AS table_name, * FROM ${gold_daily_conversion_impact}
    UNION ALL BY NAME
    SELECT 'monthly_store_performance_tiers' AS table_name, * FROM ${gold_monthly_store_tiers}
    UNION ALL BY NAME
    SELECT 'monthly_store_weighted_score' AS table_name, * FROM ${gold_monthly_store_score}
)
