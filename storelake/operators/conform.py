"""Conform legacy exports and text feeds to the expected column names and types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from storelake.functions.parsing import parse_integer, parse_double, parse_timestamp
from storelake.functions.times import day_of, start_of_month, to_utc


def column_types(df: DataFrame) -> dict[str, str]:
    """Return column types keyed by lowercase name, as Spark resolves names case-insensitively."""
    return {name.lower(): data_type for name, data_type in df.dtypes}


def conform_names(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply each rename only if the old name is present and the new one is not."""
    current_types = column_types(df)
    return df.withColumnsRenamed(
        {old: new for old, new in renames.items() if new.lower() not in current_types}
    )


def conform_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types, parsing strings strictly. Invalid values become null."""
    current_types = column_types(df)
    return df.withColumns(
        {
            name: _convert(col(name), current_types[name.lower()], dtype)
            for name, dtype in types.items()
        }
    )


def _convert(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return value
    if source_type == "timestamp":
        return to_utc(value).try_cast(target_type)
    if source_type != "string":
        return value.try_cast(target_type)
    if target_type in ("timestamp_ntz", "date"):
        return parse_timestamp(value).cast(target_type)
    if target_type in ("int", "bigint"):
        return parse_integer(value, target_type)
    if target_type.startswith(("double", "decimal")):
        return parse_double(value).try_cast(target_type)
    raise ValueError(f"cannot read text as {target_type}")


def with_utc_times(df: DataFrame) -> DataFrame:
    """Convert every timezone-aware timestamp column to timezone-naive UTC."""
    tz_columns = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    return (
        df.withColumns({name: to_utc(name) for name in tz_columns})
        if tz_columns
        else df
    )


def with_order_date(df: DataFrame) -> DataFrame:
    """Add ``order_date`` unless the table already has it."""
    if "order_date" in column_types(df):
        return df
    return df.withColumn("order_date", day_of("ordertime"))


def with_periods(df: DataFrame) -> DataFrame:
    """Derive ``order_date`` and ``order_month`` from ``ordertime``, overwriting existing values."""
    return df.withColumns(
        {"order_date": day_of("ordertime"), "order_month": start_of_month("ordertime")}
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns while blocking predicate pushdown, so expensive expressions run only once.

    Spark pushes a filter below a projection by inlining its expressions, so a string would be
    parsed once for the filter and again for the output. Using a generator prevents this.
    """
    return df.select(inline(array(struct(*columns))))
