-- The column temperature read as a finite number.
CASE WHEN regexp_full_match(temperature, ${number_pattern})
    AND isfinite(try_cast(temperature AS DOUBLE))
THEN try_cast(temperature AS DOUBLE) END
