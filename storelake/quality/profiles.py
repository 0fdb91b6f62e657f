"""Data profiling for the raw landed feeds, before any rules are applied."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    struct,
    when,
)

from storelake.functions.columns import zero_if_null
from storelake.functions.parsing import parse_double
from storelake.functions.retail import (
    PRODUCT_CATEGORIES,
    anomaly_flag,
    product_category,
    store_number,
)
from storelake.operators.joins import join_on
from storelake.runtime import materialize
from storelake.sources.datasets import read_landed_feeds, read_dataset
from storelake.tables.inspection import union_with_labels


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, distinct and numeric counts, maximum length and mode for each string column.

    All statistics are derived from value counts computed in a single scan.
    """
    value = col("value")
    occurrences = col("count")
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Placeholder rows ensure every column is reported, even for an empty table.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, occurrences)))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-occurrences).alias("rarity"), value))
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            count_rows_where(parse_double(value).isNotNull()).alias("numeric_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_duplicate_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicate key."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    duplicates = join_on(df, duplicate_keys, [key], "semi")
    versions = duplicates.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    conflicts = [
        when(has_conflict(name), name.lower()) for name in df.columns if name != key
    ]
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *conflicts).alias("differing_columns"),
    )


def review_enrichment(
    sales: DataFrame,
    readings: DataFrame,
    categories: Mapping[str, str] = PRODUCT_CATEGORIES,
) -> DataFrame:
    """Return each raw store ID, product and flag with its derived value and row count."""
    rules = {
        "store": (sales, "storeid", store_number),
        "category": (
            sales,
            "product",
            partial(product_category, categories=categories),
        ),
        "flag": (readings, "anomalyflag", anomaly_flag),
    }
    summaries = {
        name: df.groupBy(col(column).alias("raw_value"))
        .agg(count("*").alias("row_count"))
        .select(
            "raw_value",
            derive("raw_value").cast("string").alias("derived_value"),
            "row_count",
        )
        for name, (df, column, derive) in rules.items()
    }
    return union_with_labels(summaries, label="rule_name")


def reading_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a data directory's untyped device readings."""
    return profile_text_columns(read_dataset(spark, data_dir, "device_readings"))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a data directory's duplicate orders and their conflicting columns."""
    return find_duplicate_conflicts(
        read_dataset(spark, data_dir, "sales_events"), "orderid"
    )


def enrichment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and derived values for a data directory's landed feeds."""
    return review_enrichment(*read_landed_feeds(spark, data_dir))
