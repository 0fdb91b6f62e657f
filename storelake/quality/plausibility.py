"""Plausibility checks for well-formed records: volume drops, clock offsets and price outliers."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    floor,
    least,
    lit,
    when,
)

from storelake.functions.columns import first_match, zero_if_null, safe_divide
from storelake.functions.money import to_decimal_amount, is_oversized
from storelake.functions.parsing import parse_double, parse_timestamp
from storelake.functions.retail import store_number
from storelake.functions.times import day_of, start_of_month, interval_seconds
from storelake.operators.calendar import get_active_days
from storelake.operators.conform import select_without_pushdown
from storelake.operators.joins import join_on
from storelake.operators.ranking import exact_median
from storelake.plans.cleaning import clean_readings, clean_sales
from storelake.runtime import materialize
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import read_landed_feeds, read_dataset
from storelake.tables.inspection import union_with_labels


def detect_volume_drops(
    feeds: Mapping[str, DataFrame],
    as_of: date | None = None,
    lookback_weeks: int = 4,
    min_ratio: float = 0.25,
    min_baseline: float = 5,
) -> DataFrame:
    """Find days up to ``as_of`` with row counts below ``min_ratio`` of the baseline.

    The baseline is the mean row count per feed and store for the same weekday over the previous
    ``lookback_weeks``, or fewer if the store has less history. Baselines below ``min_baseline``
    rows are too small to evaluate and are skipped. Only rows on a feed's active days (see
    ``get_active_days``) are counted, and ``as_of`` defaults to the last active day.
    """
    store = store_number("storeid")
    day = day_of(parse_timestamp("ordertime"))
    keyed_feeds = {
        name: select_without_pushdown(
            df, store.alias("storeid"), day.alias("order_date")
        )
        for name, df in feeds.items()
    }
    keys = ["feed", "storeid", "order_date"]
    counts = materialize(
        union_with_labels(keyed_feeds, label="feed").dropna().groupBy(*keys).count()
    )
    counts = join_on(
        counts, get_active_days(counts, "order_date", ["feed"]), ["feed", "order_date"]
    )
    last_day = lit(as_of) if as_of else F.max("order_date")
    date_ranges = join_on(
        counts.groupBy("feed", "storeid").agg(F.min("order_date").alias("first_day")),
        counts.groupBy("feed").agg(last_day.alias("last_day")),
        ["feed"],
    )

    # Explode each count onto the same weekday of later weeks, so days with no rows also appear.
    is_current_week = col("weeks_later") == 0
    daily_counts = (
        counts.withColumn("weeks_later", explode(lit(list(range(lookback_weeks + 1)))))
        .withColumn("order_date", date_add("order_date", col("weeks_later") * 7))
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum(when(is_current_week, col("count")))).alias("row_count"),
            F.sum(when(~is_current_week, col("count"))).alias("earlier_rows"),
        )
    )
    history_weeks = least(
        floor(date_diff("order_date", "first_day") / 7), lit(lookback_weeks)
    )
    baseline = safe_divide("earlier_rows", history_weeks)
    return (
        join_on(daily_counts, date_ranges, ["feed", "storeid"])
        .filter((baseline >= min_baseline) & (col("row_count") < baseline * min_ratio))
        .filter("order_date <= last_day")
        .select(*keys, "row_count", baseline.alias("usual_rows"))
    )


def profile_numeric_ranges(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the count, range and ``oversized`` count of finite values per feed and measure.

    Exact sums and averages exclude values of 1e22 or more, so this report surfaces them.
    """
    measures = ["unitprice", "salesamount", "temperature"]
    feeds = {
        "sales": sales.select(*measures),
        "device": readings.select(
            *[parse_double(name).alias(name) for name in measures]
        ),
    }
    values = union_with_labels(feeds, label="feed").unpivot(
        "feed", measures, "measure", "value"
    )
    return (
        values.filter(F.abs("value") < math.inf)
        .groupBy("feed", "measure")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            count_if(is_oversized("value")).alias("oversized"),
        )
    )


def compute_clock_offsets(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize the time offsets between each device's readings and the orders they reference.

    The fact table joins on the exact timestamp, so it misses every early or late reading.
    The offset is the reading time minus the sale time.
    """
    orders = clean_sales(sales.filter("orderid != ''"), ("orderid", "ordertime"))
    cleaned = clean_readings(
        readings.filter("orderid != ''"), ("orderid", "ordertime", *DEVICE_KEY)
    )
    joined = join_on(
        cleaned, orders.withColumnRenamed("ordertime", "sold_at"), ["orderid"]
    )
    offset = col("offset")
    return (
        joined.withColumn("offset", interval_seconds(col("ordertime") - col("sold_at")))
        .dropna(subset=[*DEVICE_KEY, "offset"])
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("readings"),
            count_if(offset < 0).alias("early_readings"),
            count_if(offset > 0).alias("late_readings"),
            safe_divide(count_if(offset != 0), count("*")).alias("off_share"),
            F.min(offset).cast("double").alias("min_offset_seconds"),
            F.max(offset).cast("double").alias("max_offset_seconds"),
        )
    )


def find_price_outliers(sales: DataFrame, factor: int = 2) -> DataFrame:
    """Find cleaned sales priced over ``factor`` times above or below the monthly product median."""
    group_keys = ["order_month", "product"]
    orders = clean_sales(
        sales, ("orderid", "storeid", "product", "unitprice", "ordertime")
    )
    priced_orders = materialize(
        orders.withColumns(
            {
                "order_month": start_of_month("ordertime"),
                "price": to_decimal_amount("unitprice"),
            }
        ).dropna(subset=["order_month", "price"])
    )
    price, median = col("price"), col("median")
    checks = {"too_high": price > median * factor, "too_low": price * factor < median}
    medians = exact_median(priced_orders, group_keys, "price").filter(median > 0)
    return (
        join_on(priced_orders, medians, group_keys)
        .select(
            *orders.columns,
            median.cast("double").alias("median_price"),
            first_match(checks).alias("finding"),
        )
        .dropna(subset="finding")
    )


def feed_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days with unusually low volume in a data directory's sales or device feed."""
    sales, readings = read_landed_feeds(spark, data_dir)
    return detect_volume_drops({"sales": sales, "device": readings})


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clock offsets for each device in a data directory's readings."""
    return compute_clock_offsets(*read_landed_feeds(spark, data_dir))


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a data directory's sales priced over twice or under half the monthly product median."""
    return find_price_outliers(read_dataset(spark, data_dir, "sales_events"))


def feed_number_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``profile_numeric_ranges`` on a data directory's landed feeds."""
    return profile_numeric_ranges(*read_landed_feeds(spark, data_dir))
