SELECT * FROM ${gold_daily_sales_by_region}
