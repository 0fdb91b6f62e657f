WITH fact_archive AS (
    SELECT *, ${exact_salesamount} AS sales_amount FROM ${silver_incremental_merge}
)
SELECT * FROM ${gold_build}
