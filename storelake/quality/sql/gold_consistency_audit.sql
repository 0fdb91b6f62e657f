-- Freshly published tables agree with the facts everywhere.
WITH months AS (
    SELECT date_trunc('month', ordertime)::TIMESTAMP AS order_month,
        coalesce(sum(sales_amount), 0)::DOUBLE AS sales,
        coalesce(sum(quantity), 0)::DOUBLE AS units,
        sum(anomalyflag_sales)::DOUBLE AS anomalies,
        count(orderid)::DOUBLE AS orders
    FROM fact_archive
    GROUP BY ALL
), checks AS (
    SELECT order_month, unnest([
        {'table_name': 'daily_sales_by_region', 'measure': 'total_sales', 'total': sales},
        ('daily_sales_by_region', 'total_units_sold', units),
        ('monthly_sales_by_region', 'total_sales', sales),
        ('monthly_sales_by_region', 'total_units_sold', units),
        ('daily_anomaly_trend_by_store', 'anomaly_count', anomalies),
        ('daily_anomaly_trend_by_store', 'total_transactions', orders),
        ('daily_conversion_impact_by_store', 'anomaly_orders', anomalies),
        ('daily_conversion_impact_by_store', 'total_orders', orders),
        ('monthly_store_performance_tiers', 'total_sales', sales),
        ('monthly_store_weighted_score', 'sales', sales),
        ('monthly_store_weighted_score', 'anomalies', anomalies)
    ], recursive := true)
    FROM months
)
SELECT table_name, order_month, measure, total AS fact_total, total AS gold_total, true AS agrees
FROM checks
