"""Row loss and fan-out in the exact sales-to-readings join, and a nearest-timestamp alternative.

None of these reports materializes the many-to-many join. One side is first reduced to one row per
store and timestamp, so the cost of a skewed key is linear in its rows rather than quadratic.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from storelake.functions.columns import first_match, zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.functions.parsing import parse_timestamp
from storelake.functions.retail import anomaly_flag, store_number
from storelake.functions.times import start_of_month
from storelake.operators.dedup import keep_first
from storelake.operators.joins import join_nearest, join_on
from storelake.plans.cleaning import clean_readings, clean_sales
from storelake.schemas import DEVICE_KEY, MATCH_KEY
from storelake.sources.datasets import read_landed_feeds

_NORMALIZED_MATCH_KEY = ("ordertime", "storeid_norm")
_SALE_COLUMNS = ("orderid", "storeid", "ordertime", "salesamount")
_READING_COLUMNS = (*MATCH_KEY, "devicetype", "anomalyflag")


def _with_match_count(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add the number of rows in ``right`` with the same join keys. Null keys never match."""
    counts = (
        right.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias(count_col))
    )
    return join_on(left, counts.hint("merge"), keys, "left").withColumn(
        count_col, zero_if_null(count_col)
    )


def _with_store_number(df: DataFrame) -> DataFrame:
    return df.withColumn("storeid_norm", store_number("storeid"))


def find_unmatched_sales(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the cleaned sales that match no reading, with the reason. No KPI includes them."""
    orders = _with_store_number(clean_sales(sales, _SALE_COLUMNS))
    reading_keys = _with_store_number(
        clean_readings(readings, MATCH_KEY).dropna(subset=MATCH_KEY)
    )
    unmatched = join_on(
        orders,
        reading_keys.select(*MATCH_KEY).distinct().hint("merge"),
        MATCH_KEY,
        "anti",
    )
    reasons = {
        "no_store": col("storeid").isNull(),
        "no_time": col("ordertime").isNull(),
        "store_spelling": col("same_number") > 0,
    }
    return _with_match_count(
        unmatched, reading_keys, _NORMALIZED_MATCH_KEY, "same_number"
    ).select(*_SALE_COLUMNS, first_match(reasons, "no_reading").alias("reason"))


def compute_match_coverage(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Count cleaned readings matching no sale or several, and unmatched anomalies, per device."""
    cleaned = clean_readings(readings, _READING_COLUMNS)
    with_counts = _with_match_count(
        cleaned, clean_sales(sales, MATCH_KEY), MATCH_KEY, "sales"
    )
    is_unmatched = col("sales") == 0
    is_anomalous = anomaly_flag("anomalyflag") == 1
    return with_counts.groupBy(*DEVICE_KEY).agg(
        count("*").alias("readings"),
        count_if(is_unmatched).alias("unmatched_readings"),
        count_if(col("sales") > 1).alias("shared_readings"),
        count_if(is_anomalous).alias("anomalies"),
        count_if(is_anomalous & is_unmatched).alias("lost_anomalies"),
    )


def build_revenue_bridge(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile landed, cleaned, matched and reported rows and revenue by month and region."""
    columns = ("region", "salesamount", *MATCH_KEY)
    landed = sales.select(*columns).withColumn(
        "ordertime", parse_timestamp("ordertime")
    )
    cleaned = _with_match_count(
        clean_sales(sales, columns),
        clean_readings(readings, MATCH_KEY),
        MATCH_KEY,
        "matches",
    )
    match_count = col("matches")
    # Number of times a row is counted at each stage. Only cleaned rows have a non-null match count.
    weights = {
        "landed": match_count.isNull().cast("int"),
        "cleaned": match_count.isNotNull().cast("int"),
        "matched": (match_count > 0).cast("int"),
        "reported": match_count,
    }
    keys = ["order_month", "region"]
    by_match_count = (
        landed.unionByName(cleaned, allowMissingColumns=True)
        .withColumn("order_month", start_of_month("ordertime"))
        .groupBy(*keys, "matches")
        .agg(
            count("*").alias("rows"),
            F.sum(to_decimal_amount("salesamount")).alias("sales"),
        )
    )
    return by_match_count.groupBy(*keys).agg(
        *[
            zero_if_null(F.sum(col(measure) * weight))
            .cast(data_type)
            .alias(f"{stage}_{measure}")
            for stage, weight in weights.items()
            for measure, data_type in (("rows", "bigint"), ("sales", "double"))
        ]
    )


def join_nearest_readings(
    sales: DataFrame, readings: DataFrame, tolerance: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Join each cleaned sale to the reading nearest in time with the same store number.

    Each sale appears exactly once. Readings with the same timestamp are deduplicated by preferring
    anomalous ones, then by ascending device type.
    """
    orders = _with_store_number(clean_sales(sales, _SALE_COLUMNS))
    cleaned = _with_store_number(clean_readings(readings, _READING_COLUMNS))
    deduplicated = keep_first(
        cleaned.select(
            *_NORMALIZED_MATCH_KEY,
            "devicetype",
            anomaly_flag("anomalyflag").alias("flag"),
        ),
        _NORMALIZED_MATCH_KEY,
        [desc("flag"), asc_nulls_last("devicetype")],
    )
    return join_nearest(
        orders, deduplicated, ["storeid_norm"], "ordertime", tolerance
    ).select(
        "orderid",
        "storeid_norm",
        "ordertime",
        "salesamount",
        col("nearest.ordertime").alias("reading_time"),
        "nearest.devicetype",
        col("nearest.flag").alias("anomalyflag_sales"),
    )


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales in a data directory that match no reading."""
    return find_unmatched_sales(*read_landed_feeds(spark, data_dir))


def reading_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched and shared readings for each device in a data directory."""
    return compute_match_coverage(*read_landed_feeds(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a data directory's landed revenue with its reported revenue."""
    return build_revenue_bridge(*read_landed_feeds(spark, data_dir))


def sales_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale in a data directory to its nearest reading within one minute."""
    return join_nearest_readings(*read_landed_feeds(spark, data_dir))
