-- The number in the column storeid.
CASE WHEN regexp_full_match(replace(storeid, 'Store-', ''), ' *[+-]?\d+ *')
THEN try_cast(replace(storeid, 'Store-', '') AS INTEGER) END
