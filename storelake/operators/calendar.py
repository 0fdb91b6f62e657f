"""Identify a feed's active days, excluding isolated dates caused by clock errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, unix_date

_MAX_GAP_DAYS = 7


def get_active_days(
    df: DataFrame, date_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct dates that are within a week of another date in the group."""
    window = Window.partitionBy(*by).orderBy(unix_date(date_column))
    n_nearby = count("*").over(window.rangeBetween(-_MAX_GAP_DAYS, _MAX_GAP_DAYS))
    days = df.select(*by, date_column).distinct()
    return days.withColumn("_nearby", n_nearby).filter("_nearby > 1").drop("_nearby")
