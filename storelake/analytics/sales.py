"""Sales by region, category and store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
    year,
)

from storelake.functions.columns import first_match, zero_if_null, safe_divide
from storelake.functions.times import month_number
from storelake.operators.joins import join_on
from storelake.plans.facts import archived_facts
from storelake.plans.kpis import sales_measures


def build_sales_rollup(facts: DataFrame) -> DataFrame:
    """Roll up sales by month, region and category; ``grain`` separates subtotals from null keys."""
    levels = {"month": "order_month", "region": "region", "category": "productcategory"}
    grain_conditions = {
        grain: grouping(levels[grain]) == 0 for grain in reversed(levels)
    }
    rollup = facts.rollup(*levels.values()).agg(
        first_match(grain_conditions, "total").alias("grain"), *sales_measures()
    )
    # A rollup of empty input has no grand total row, so union in a default one.
    empty_total = facts.limit(0).agg(lit("total").alias("grain"), *sales_measures())
    return (
        rollup.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *levels.values())
        .agg(*[F.max(name).alias(name) for name in empty_total.columns[1:]])
    )


def get_top_stores(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` stores by sales per month and region, with their regional sales share."""
    group_keys = ["order_month", "region"]
    store_sales = facts.groupBy(*group_keys, "storeid").agg(
        F.sum("salesamount").alias("sales")
    )
    region_sales = store_sales.groupBy(*group_keys).agg(
        F.sum("sales").alias("market_sales")
    )
    # Spark also applies the rank filter before the shuffle, so each task gets few rows per group.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("sales"), "storeid")
    )
    ranked = store_sales.dropna(subset=["storeid", "sales"]).withColumn("place", rank)
    return join_on(
        ranked.filter(col("place") <= top_n), region_sales, group_keys
    ).select(
        *group_keys,
        "place",
        "storeid",
        col("sales").cast("double").alias("total_sales"),
        safe_divide("sales", "market_sales").alias("region_share"),
    )


def compute_regional_growth(facts: DataFrame) -> DataFrame:
    """Compute each region's sales, month-over-month growth and YTD sales by calendar month."""
    monthly_sales = facts.groupBy("order_month", "region").agg(
        F.sum("salesamount").alias("sales")
    )
    region_window = Window.partitionBy("region").orderBy(month_number("order_month"))
    ytd_window = Window.partitionBy("region", year("order_month")).orderBy(
        "order_month"
    )
    prev_sales = col("previous")
    return monthly_sales.withColumn(
        "previous", F.max("sales").over(region_window.rangeBetween(-1, -1))
    ).select(
        "order_month",
        "region",
        col("sales").cast("double").alias("total_sales"),
        prev_sales.cast("double").alias("previous_sales"),
        safe_divide(col("sales") - prev_sales, F.abs(prev_sales)).alias("growth"),
        F.sum("sales").over(ytd_window).cast("double").alias("year_to_date_sales"),
    )


def compute_order_conversion(facts: DataFrame) -> DataFrame:
    """Compute daily store conversion and revenue, deduplicating orders with multiple readings."""
    orders = (
        facts.filter("orderid IS NOT NULL")
        .groupBy("order_date", "storeid", "orderid")
        .agg(
            zero_if_null(F.max("salesamount")).alias("amount"),
            (count_if(col("anomalyflag_sales") == 1) > 0).alias("affected"),
        )
    )
    is_affected = col("affected")
    return orders.groupBy("order_date", "storeid").agg(
        count("*").alias("total_orders"),
        count_if(is_affected).alias("affected_orders"),
        safe_divide(count_if(~is_affected), count("*")).alias("success_rate"),
        F.sum("amount").cast("double").alias("total_sales"),
        zero_if_null(F.sum(when(is_affected, col("amount"))))
        .cast("double")
        .alias("affected_sales"),
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales rollup from the fact archive in ``data_dir``."""
    return build_sales_rollup(archived_facts(spark, data_dir))


def top_stores_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores per region and month from the fact archive in ``data_dir``."""
    return get_top_stores(archived_facts(spark, data_dir))


def region_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional sales growth from the fact archive in ``data_dir``."""
    return compute_regional_growth(archived_facts(spark, data_dir))


def order_level_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level conversion from the fact archive in ``data_dir``."""
    return compute_order_conversion(archived_facts(spark, data_dir))
