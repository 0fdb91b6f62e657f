"""KPI definitions over rows prepared by ``prepare_kpi_input``.

Every fact row counts, so an order with three readings adds its amount three times; only
``distinct_orders`` is unaffected by this join fan-out. A null region or store forms its own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    desc,
    getbit,
    lit,
    posexplode_outer,
    when,
)

from storelake.functions.columns import indicator, zero_if_null, safe_divide
from storelake.functions.times import day_of
from storelake.operators.ranking import assign_tier, with_min_max_norms
from storelake.settings import DEFAULT_RULES, BusinessRules

# In a month where all stores are tied, each gets the maximum sales score and no anomaly penalty.
_NORMS_IF_CONSTANT = {"sales": 1.0, "anomalies": 0.0}


def sales_measures() -> list[Column]:
    """Return the aggregate expressions common to all sales tables."""
    return [
        F.sum("salesamount").cast("double").alias("total_sales"),
        F.sum("quantity").alias("total_units_sold"),
        count_distinct("orderid").alias("distinct_orders"),
    ]


def aggregate_region_daily(facts: DataFrame) -> DataFrame:
    """Aggregate facts by region and day, as the input to both regional tables.

    ``first_orders`` counts an order only on the first day it appears in a month, so it sums to the
    month's distinct orders. Encoding each order's days as a bitmask lets both counts share a shuffle.
    """
    group_keys = ("order_month", "region")
    sums = facts.groupBy(*group_keys, "order_date").agg(
        F.sum("salesamount").alias("sales"), F.sum("quantity").alias("units")
    )
    day_bit = call_function("shiftleft", lit(1), dayofmonth("order_date") - 1)
    by_order = facts.filter(col("orderid").isNotNull()).groupBy(*group_keys, "orderid")
    bitmask_counts = (
        by_order.agg(bit_or(day_bit).alias("days")).groupBy(*group_keys, "days").count()
    )
    offsets = F.filter(lit(list(range(31))), lambda offset: getbit("days", offset) == 1)
    order_counts = bitmask_counts.select(
        "*", posexplode_outer(offsets).alias("earlier", "offset")
    ).select(
        *group_keys,
        date_add(day_of("order_month"), "offset").alias("order_date"),
        col("count").alias("orders"),
        when(zero_if_null(col("earlier")) == 0, col("count")).alias("first_orders"),
    )
    partial_aggregates = sums.unionByName(order_counts, allowMissingColumns=True)
    return partial_aggregates.groupBy(*group_keys, "order_date").agg(
        *[
            F.sum(measure).alias(measure)
            for measure in ("sales", "units", "orders", "first_orders")
        ]
    )


def aggregate_regional_sales(region_daily: DataFrame, period: str) -> DataFrame:
    """Roll up ``aggregate_region_daily`` to sales, units and distinct orders per region and period."""
    orders_column = {"order_date": "orders", "order_month": "first_orders"}[period]
    return region_daily.groupBy(period, "region").agg(
        F.sum("sales").cast("double").alias("total_sales"),
        F.sum("units").alias("total_units_sold"),
        zero_if_null(F.sum(orders_column)).alias("distinct_orders"),
    )


def aggregate_store_daily(facts: DataFrame) -> DataFrame:
    """Aggregate additive measures by store and day, as the input to all store KPIs."""
    return facts.groupBy("order_month", "order_date", "storeid").agg(
        F.sum("salesamount").alias("sales"),
        F.sum("anomalyflag_sales").alias("anomalies"),
        count_if(col("anomalyflag_sales") == 1).alias("flagged_rows"),
        count("orderid").alias("transactions"),
    )


def aggregate_store_monthly(store_daily: DataFrame) -> DataFrame:
    """Roll up ``aggregate_store_daily`` to exact ``sales`` and ``anomalies`` per store and month."""
    return store_daily.groupBy("order_month", "storeid").agg(
        *[F.sum(measure).alias(measure) for measure in ("sales", "anomalies")]
    )


def compute_anomaly_trend(store_daily: DataFrame) -> DataFrame:
    """Compute the daily anomaly count and rate. Null order ids can push the rate above 1."""
    return store_daily.select(
        "order_date",
        "storeid",
        col("anomalies").alias("anomaly_count"),
        col("transactions").alias("total_transactions"),
        safe_divide("anomalies", "transactions").alias("anomaly_rate"),
    )


def compute_conversion_impact(store_daily: DataFrame) -> DataFrame:
    """Compute each store's daily share of orders with no device anomaly."""
    successful_orders = col("transactions") - col("flagged_rows")
    return store_daily.select(
        "order_date",
        "storeid",
        col("flagged_rows").alias("anomaly_orders"),
        col("transactions").alias("total_orders"),
        successful_orders.alias("successful_orders"),
        safe_divide(successful_orders, "transactions").alias("success_rate"),
        indicator(col("flagged_rows") > 0).alias("had_anomaly_day"),
    )


def compute_store_tiers(
    store_monthly: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each store a tier by its percent rank in monthly sales. Equal sales share a tier."""
    percent_rank = F.percent_rank().over(
        Window.partitionBy("order_month").orderBy(desc("sales"))
    )
    return store_monthly.select(
        "order_month",
        "storeid",
        col("sales").cast("double").alias("total_sales"),
        assign_tier(percent_rank, rules.tier_cuts, rules.tier_labels).alias(
            "performance_tier"
        ),
    )


def with_normalized_store_metrics(store_monthly: DataFrame) -> DataFrame:
    """Add the monthly min and max of sales and anomalies, and each store's normalized values."""
    return with_min_max_norms(store_monthly, ["order_month"], _NORMS_IF_CONSTANT)


def compute_store_scores(
    store_monthly: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a weighted monthly score that rewards sales and penalizes the anomaly count."""
    reward = col("sales_norm") * rules.sales_weight
    penalty = col("anomalies_norm") * rules.anomaly_weight
    return with_normalized_store_metrics(store_monthly).select(
        "order_month",
        "storeid",
        col("sales").cast("double"),
        "anomalies",
        (reward - penalty).alias("performance_score"),
    )
