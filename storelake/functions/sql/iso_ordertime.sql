-- The column ordertime read as ISO time, in UTC.
CASE WHEN regexp_full_match(
    ordertime,
    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)? *'
) THEN
    try_cast(regexp_extract(ordertime, '\d{4}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)
    - coalesce(try_cast(regexp_extract(ordertime, '\+(\d\d:\d\d)', 1) || ':00' AS INTERVAL), '0 s')
    + coalesce(try_cast(regexp_extract(ordertime, '-(\d\d:\d\d)', 1) || ':00' AS INTERVAL), '0 s')
END
