-- The column salesamount rounded to six decimals.
CASE WHEN isfinite(salesamount) THEN try_cast(salesamount AS DECIMAL(28, 6)) END
