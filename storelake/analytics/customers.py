"""Customer identity resolution, value tiers and retention."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lead

from storelake.functions.columns import indicator, zero_if_null, safe_divide
from storelake.functions.times import start_of_month
from storelake.operators.components import connected_components
from storelake.operators.joins import join_on
from storelake.operators.ranking import assign_tier, with_rank
from storelake.plans.facts import archived_facts
from storelake.runtime import materialize
from storelake.settings import DEFAULT_RULES, BusinessRules
from storelake.sources.datasets import read_dataset


def assign_value_tiers(
    facts: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Rank customers by spend on deduplicated orders and apply the store tier thresholds."""
    orders = (
        facts.filter("customerid != '' AND orderid != ''")
        .groupBy("customerid", "orderid")
        .agg(
            zero_if_null(F.max("salesamount")).alias("amount"),
            F.max("ordertime").alias("ordertime"),
        )
    )
    customers = orders.groupBy("customerid").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("total_spend"),
        F.max("ordertime").alias("last_order_at"),
    )
    return with_rank(materialize(customers), [], "total_spend").select(
        "customerid",
        "order_count",
        col("total_spend").cast("double"),
        "last_order_at",
        col("percent_rank").alias("spend_rank"),
        assign_tier("percent_rank", rules.tier_cuts, rules.tier_labels).alias(
            "value_tier"
        ),
    )


def compute_return_rates(facts: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute monthly repeat-visit rates for visits with and without an anomaly.

    A visit is one customer on one day, and a repeat must follow within ``within_days`` days. Visits
    whose follow-up window extends past the end of the data are excluded.
    """
    visits = (
        facts.filter("customerid != ''")
        .groupBy("customerid", "order_date")
        .agg(F.max(indicator(col("anomalyflag_sales") == 1)).alias("had_anomaly"))
    )
    cutoff_date = date_add("order_date", within_days)
    next_visit = lead("order_date").over(
        Window.partitionBy("customerid").orderBy("order_date")
    )
    max_order_date = facts.agg(F.max("order_date")).scalar()
    return (
        visits.withColumn("came_back", next_visit <= cutoff_date)
        .filter(cutoff_date <= max_order_date)
        .groupBy(start_of_month("order_date").alias("order_month"), "had_anomaly")
        .agg(count("*").alias("visits"), count_if("came_back").alias("returned"))
        .withColumn("return_rate", safe_divide("returned", "visits"))
    )


def resolve_customer_identities(*tables: DataFrame) -> DataFrame:
    """Group customer ids that share an order, directly or transitively, using connected components.

    Each table must have ``orderid`` and ``customerid``. An order's customer ids are linked to the
    smallest one rather than pairwise, so the edge count is linear in the number of ids per order.
    """
    projections = [table.select("orderid", "customerid") for table in tables]
    customer_rows = functools.reduce(DataFrame.union, projections).filter(
        "customerid != ''"
    )
    order_customers = (
        customer_rows.filter("orderid != ''").select("orderid", "customerid").distinct()
    )
    shared_orders = (
        order_customers.groupBy("orderid")
        .agg(F.min("customerid").alias("first_id"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = join_on(order_customers, shared_orders, ["orderid"]).select(
        "customerid", "first_id"
    )
    components = connected_components(edges).toDF("customerid", "group_id")

    group_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    members = join_on(
        customer_rows.select("customerid").distinct(),
        components,
        ["customerid"],
        "left",
    )
    customer_groups = members.withColumn("group_id", coalesce("group_id", "customerid"))
    return join_on(customer_groups, group_counts, ["group_id"], "left").select(
        "customerid", "group_id", (zero_if_null("others") + 1).alias("group_size")
    )


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer value tiers from the fact archive in ``data_dir``."""
    return assign_value_tiers(archived_facts(spark, data_dir))


def customer_return_after_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day repeat-visit rates from the fact archive in ``data_dir``."""
    return compute_return_rates(archived_facts(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities across the sales feed and warehouse orders in ``data_dir``."""
    sales = read_dataset(spark, data_dir, "sales_events")
    return resolve_customer_identities(
        sales, read_dataset(spark, data_dir, "warehouse_orders")
    )
