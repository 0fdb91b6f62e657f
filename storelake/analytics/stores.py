"""Metrics underlying store tiers and scores, and month-over-month tier transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from storelake.functions.columns import first_match
from storelake.functions.times import month_number
from storelake.operators.ranking import with_rank
from storelake.plans.facts import archived_facts
from storelake.plans.kpis import (
    aggregate_store_daily,
    aggregate_store_monthly,
    compute_store_tiers,
    with_normalized_store_metrics,
)
from storelake.runtime import materialize
from storelake.settings import DEFAULT_RULES, BusinessRules


def explain_store_ranks(facts: DataFrame) -> DataFrame:
    """Return each store's monthly percent rank and normalized metrics, with monthly min and max."""
    store_monthly = materialize(aggregate_store_monthly(aggregate_store_daily(facts)))
    return with_normalized_store_metrics(
        with_rank(store_monthly, ["order_month"], "sales")
    ).select(
        "order_month",
        "storeid",
        col("sales").cast("double"),
        "anomalies",
        col("percent_rank").alias("sales_rank"),
        col("min_sales").cast("double"),
        col("max_sales").cast("double"),
        "min_anomalies",
        "max_anomalies",
        "sales_norm",
        "anomalies_norm",
    )


def compute_tier_transitions(
    tiers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each store's month-over-month tier change and consecutive months in its tier.

    ``tiers`` is the gold table of monthly tiers. A missing calendar month resets the streak.
    """
    month = month_number("order_month")
    store_window = Window.partitionBy("storeid").orderBy(month)
    tier_order = lit(list(rules.tier_labels))
    tier_rank = array_position(tier_order, col("performance_tier"))
    prev_rank = array_position(tier_order, col("previous_tier"))
    transitions = {
        "new": prev_rank.isNull(),
        "up": tier_rank < prev_rank,
        "down": tier_rank > prev_rank,
    }
    streak_start = F.max(when(col("tier_move") != "same", month)).over(store_window)
    return (
        tiers.filter("storeid IS NOT NULL")
        .select("order_month", "storeid", "performance_tier")
        .withColumn(
            "previous_tier",
            F.max("performance_tier").over(store_window.rangeBetween(-1, -1)),
        )
        .withColumn("tier_move", first_match(transitions, "same"))
        .withColumn("months_in_tier", month - streak_start + 1)
    )


def store_rank_and_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store ranks and normalized metrics from the fact archive in ``data_dir``."""
    return explain_store_ranks(archived_facts(spark, data_dir))


def store_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store tier transitions from the fact archive in ``data_dir``."""
    store_monthly = materialize(
        aggregate_store_monthly(aggregate_store_daily(archived_facts(spark, data_dir)))
    )
    return compute_tier_transitions(compute_store_tiers(store_monthly))
