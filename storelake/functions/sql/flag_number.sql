-- The column anomalyflag read as a number.
CASE WHEN regexp_full_match(anomalyflag, ${number_pattern}) THEN try_cast(anomalyflag AS DOUBLE) END
