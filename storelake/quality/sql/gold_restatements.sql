WITH sides AS (
    SELECT 'after' AS side, * FROM ${gold_incremental_refresh}
    UNION ALL
    SELECT 'before', * FROM (
        WITH fact_archive AS (
            SELECT *, ${exact_salesamount} AS sales_amount FROM ${silver_fact_build}
        )
        SELECT * FROM ${gold_build}
    )
), versions AS (
    -- Only a score can move by less than the tolerance, so all else is compared as text.
    SELECT *, row(*COLUMNS(* EXCLUDE (side, performance_score)))::VARCHAR AS exact FROM sides
), changed AS (
    FROM versions own WHERE NOT EXISTS (
        FROM versions other
        WHERE other.side <> own.side AND other.exact = own.exact
            AND abs(coalesce(other.performance_score, 9) - coalesce(own.performance_score, 9)) <= 1e-9
    )
)
SELECT
    CASE WHEN count(*) OVER (PARTITION BY table_name, order_date, order_month, region, storeid) = 2
        THEN side WHEN side = 'after' THEN 'added' ELSE 'removed' END AS change_type,
    * EXCLUDE (side, exact)
FROM changed
