"""Reconcile the sales feed with the orders booked in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from storelake.functions.columns import first_match
from storelake.operators.dedup import keep_first
from storelake.plans.cleaning import clean_sales
from storelake.sources.datasets import read_dataset


def reconcile(
    sales: DataFrame, bookings: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return one row per order that is missing on one side or differs in amount or quantity.

    The feed is cleaned first, and bookings are deduplicated to the latest record per order.
    """
    sales_with_id = sales.filter("orderid IS NOT NULL")
    feed_orders = clean_sales(
        sales_with_id, ("orderid", "quantity", "salesamount")
    ).select(
        "orderid",
        lit(True).alias("in_feed"),
        col("salesamount").alias("feed_amount"),
        col("quantity").alias("feed_quantity"),
    )
    newest_first = [desc_nulls_last("updated_at"), desc("order_key")]
    warehouse_orders = keep_first(
        bookings.filter("orderid IS NOT NULL"), ["orderid"], newest_first
    ).select(
        "orderid",
        "order_key",
        col("salesamount").alias("warehouse_amount"),
        col("quantity").alias("warehouse_quantity"),
    )

    feed_amount = col("feed_amount")
    warehouse_amount = col("warehouse_amount")
    checks = {
        "feed_only": col("order_key").isNull(),
        "warehouse_only": col("in_feed").isNull(),
        "amount_differs": (feed_amount.isNull() != warehouse_amount.isNull())
        | (F.abs(feed_amount - warehouse_amount) > tolerance),
        "quantity_differs": ~col("feed_quantity").eqNullSafe(col("warehouse_quantity")),
    }
    return (
        feed_orders.join(warehouse_orders, "orderid", "full")
        .select(
            "orderid",
            first_match(checks).alias("finding"),
            feed_amount,
            warehouse_amount,
            "feed_quantity",
            "warehouse_quantity",
            "order_key",
        )
        .filter("finding IS NOT NULL")
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between a data directory's sales feed and warehouse orders."""
    sales = read_dataset(spark, data_dir, "sales_events")
    return reconcile(sales, read_dataset(spark, data_dir, "warehouse_orders"))
