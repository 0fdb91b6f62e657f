"""Approximate aggregations using fixed-size sketches that are built per task and then merged.

Only sketches are shuffled, never raw ids or values.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from storelake.functions.times import start_of_month
from storelake.lake import Lake
from storelake.plans.cleaning import parse_readings
from storelake.plans.facts import archived_facts
from storelake.sources.datasets import read_dataset
from storelake.tables.inspection import union_with_labels

DAILY_SKETCHES_TABLE = "daily_id_sketches"

_MERGE_BUCKETS = 256

# Log2 of the sketch sizes. Standard errors are about 0.8% (HLL) and 0.4% (Theta).
_HLL_BITS = 14
_THETA_BITS = 16


def _sketch_key(id_col: str) -> Column:
    """Hash non-null ids so that empty strings, which sketches would skip, are still counted."""
    return when(col(id_col).isNotNull(), xxhash64(id_col))


def build_daily_id_sketches(facts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order and customer ids per day and region."""
    return facts.groupBy("order_date", "region").agg(
        hll_sketch_agg(_sketch_key("orderid"), _HLL_BITS).alias("orders"),
        hll_sketch_agg(_sketch_key("customerid"), _HLL_BITS).alias("customers"),
    )


def estimate_distinct_ids(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per region by day, by month and overall."""
    period_starts = {
        "day": col("order_date"),
        "month": trunc("order_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch_col)).alias(f"approx_{sketch_col}")
        for sketch_col in ("orders", "customers")
    ]
    exploded = daily_sketches.select("*", inline(array(*periods)))
    return exploded.groupBy("grain", "period_start", "region").agg(*estimates)


def sketch_and_estimate(lake: Lake, facts: DataFrame) -> DataFrame:
    """Write the daily sketches of ``facts`` to a gold table and estimate all grains from it."""
    return estimate_distinct_ids(
        lake.gold(DAILY_SKETCHES_TABLE).overwrite(build_daily_id_sketches(facts)).read()
    )


def estimate_temperature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate monthly temperature percentiles per device type, with at most 0.05% rank error."""
    temperatures = parse_readings(
        readings, required=["celsius"], optional=["reading_time", "devicetype"]
    )
    group_keys = ["reading_month", "devicetype"]
    summary = (
        temperatures.withColumn("reading_month", start_of_month("reading_time"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            percentile_approx("celsius", [p / 100 for p in percentiles], 2000).alias(
                "found"
            ),
        )
    )
    quantiles = [col("found")[i].alias(f"p{p}") for i, p in enumerate(percentiles)]
    return summary.select(*group_keys, "value_count", *quantiles)


def _merge_bucket() -> Column:
    """Assign a merge bucket, so the final task receives one sketch per bucket, not one per task."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.002
) -> DataFrame:
    """Find all values whose share of the non-null rows is at least ``min_support``.

    Values below half of ``min_support`` are never returned. The frequent-items sketch is sized so
    that its error, which is independent of row order, stays below a fifth of ``min_support``.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(20 / min_support)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    buckets = df.dropna(subset=column).select(column, _merge_bucket()).groupBy("_lane")
    buckets = buckets.agg(sketch.alias("sketch"), count("*").alias("rows"))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no rows.
    summary = buckets.groupBy(lit(True)).agg(
        top_k.alias("top"), F.sum("rows").alias("total_rows")
    )
    candidates = summary.select(
        inline("top").alias(column, "approx_rows"), "total_rows"
    )
    return candidates.filter(
        col("approx_rows") >= 0.75 * min_support * col("total_rows")
    )


def estimate_order_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each source pair, estimate distinct orders per side, in the union and the intersection."""
    order_key = _sketch_key("orderid").alias("id")
    ids = union_with_labels(
        {name: df.select(order_key) for name, df in sources.items()}
    )

    def build_sketch(name: str) -> Column:
        source_order_id = when(col("table_name") == name, col("id"))
        return theta_sketch_agg(source_order_id, _THETA_BITS).alias(name)

    def compare_sketches(left: str, right: str) -> Column:
        left_size = theta_sketch_estimate(left)
        right_size = theta_sketch_estimate(right)
        intersection_size = theta_sketch_estimate(theta_intersection(left, right))
        return struct(
            lit(left).alias("left_table"),
            lit(right).alias("right_table"),
            left_size.alias("left_orders"),
            right_size.alias("right_orders"),
            theta_sketch_estimate(theta_union(left, right, _THETA_BITS)).alias(
                "either_orders"
            ),
            least(intersection_size, left_size, right_size).alias("shared_orders"),
        )

    pairs = [
        compare_sketches(left, right)
        for left, right in combinations(sorted(sources), 2)
    ]
    buckets = (
        ids.select("*", _merge_bucket())
        .groupBy("_lane")
        .agg(*map(build_sketch, sources))
    )
    merged = buckets.agg(
        *[theta_union_agg(name, _THETA_BITS).alias(name) for name in sources]
    )
    return merged.select(inline(array(*pairs)))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers from daily sketches of the facts in ``data_dir``."""
    return sketch_and_estimate(Lake.for_one_run(spark), archived_facts(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles from the readings in ``data_dir`` for alert thresholds."""
    return estimate_temperature_quantiles(
        read_dataset(spark, data_dir, "device_readings")
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer ids (heavy hitters) from the sales feed in ``data_dir``."""
    return find_frequent_values(
        read_dataset(spark, data_dir, "sales_events"), "customerid"
    )


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise order overlap between the two feeds and the warehouse in ``data_dir``."""
    names = ("device_readings", "sales_events", "warehouse_orders")
    return estimate_order_overlap(
        {name: read_dataset(spark, data_dir, name) for name in names}
    )
