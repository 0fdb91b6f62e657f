WITH RECURSIVE passes AS (
    SELECT storeid, devicetype, count(*) AS value_count, list(celsius) AS kept, 0 AS rounds
    FROM ${typed_readings}
    WHERE storeid IS NOT NULL AND devicetype IS NOT NULL AND celsius IS NOT NULL
    GROUP BY storeid, devicetype
    UNION ALL
    SELECT storeid, devicetype, value_count, [x FOR x IN kept IF abs(x - mean) <= reach] AS rest,
        rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    WHERE len(rest) < len(kept)
)
SELECT storeid, devicetype, value_count, len(kept) AS kept_count, rounds,
    list_avg(kept) AS baseline, list_stddev_pop(kept) AS spread
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY storeid, devicetype)
