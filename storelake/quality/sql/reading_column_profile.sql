WITH counted AS (
    SELECT column_name, cell, count(*) AS n,
        regexp_full_match(cell, ${number_pattern})
            AND isfinite(try_cast(cell AS DOUBLE)) AS is_number
    FROM device_readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(sum(n) FILTER (is_number), 0)::BIGINT AS numeric_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (DESCRIBE device_readings) LEFT JOIN counted USING (column_name)
GROUP BY column_name
