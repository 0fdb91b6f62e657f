"""Device anomaly rates, streaks, causes and sales impact.

Window functions here run on one row per store and day, so partition size is bounded by the number
of days, even for the busiest store.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    row_number,
    sequence,
    unix_date,
    when,
)

from storelake.functions.columns import zero_if_null, safe_divide
from storelake.operators.joins import join_on
from storelake.plans.facts import archived_facts
from storelake.plans.kpis import aggregate_store_daily


def compute_rolling_anomaly_rates(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute store and chain-wide anomaly rates over the last ``window_days`` calendar days."""
    store_daily = aggregate_store_daily(facts)
    count_aggs = [F.sum(name).alias(name) for name in ("anomalies", "transactions")]
    window_end_dates = explode(
        sequence("order_date", date_add("order_date", window_days - 1))
    )
    chain_rates = (
        store_daily.groupBy("order_date")
        .agg(*count_aggs)
        .withColumn("order_date", window_end_dates)
        .groupBy("order_date")
        .agg(
            safe_divide(F.sum("anomalies"), F.sum("transactions")).alias(
                f"chain_rate_{window_days}d"
            )
        )
    )
    store_window = Window.partitionBy("storeid").orderBy(unix_date("order_date"))
    rolling_window = store_window.rangeBetween(1 - window_days, 0)
    anomalies = F.sum("anomalies").over(rolling_window)
    transactions = F.sum("transactions").over(rolling_window)
    store_rates = store_daily.select(
        "order_date",
        "storeid",
        anomalies.alias(f"anomalies_{window_days}d"),
        transactions.alias(f"transactions_{window_days}d"),
        safe_divide(anomalies, transactions).alias(f"anomaly_rate_{window_days}d"),
    )
    return join_on(store_rates, chain_rates, ["order_date"], "left")


def compute_sales_impact(facts: DataFrame) -> DataFrame:
    """Compare each store's mean daily sales on days with and without anomalies."""
    day_filters = {
        "anomaly": col("flagged_rows") > 0,
        "normal": col("flagged_rows") == 0,
    }

    def mean_sales(condition: Column) -> Column:
        return safe_divide(
            F.sum(when(condition, zero_if_null("sales"))), count_if(condition)
        )

    store_daily = aggregate_store_daily(facts)
    store_stats = store_daily.groupBy("storeid").agg(
        *[
            count_if(condition).alias(f"{label}_days")
            for label, condition in day_filters.items()
        ],
        *[
            mean_sales(condition).alias(f"{label}_day_sales")
            for label, condition in day_filters.items()
        ],
    )
    return store_stats.withColumn(
        "sales_ratio", safe_divide("anomaly_day_sales", "normal_day_sales")
    )


def find_anomaly_streaks(facts: DataFrame) -> DataFrame:
    """Find each store's streaks of consecutive calendar days with anomalies (gaps and islands)."""
    anomaly_days = aggregate_store_daily(
        facts.filter("anomalyflag_sales = 1 AND storeid IS NOT NULL")
    )
    row_num = row_number().over(Window.partitionBy("storeid").orderBy("order_date"))
    return (
        anomaly_days.withColumn("streak", unix_date("order_date") - row_num)
        .groupBy("storeid", "streak")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("flagged_rows").alias("anomaly_count"),
        )
        .drop("streak")
    )


def summarize_anomaly_causes(facts: DataFrame) -> DataFrame:
    """Aggregate anomaly counts, affected stores and sales by month, device type and anomaly type."""
    anomalies = facts.filter("anomalyflag_sales = 1")
    causes = anomalies.groupBy("order_month", "devicetype", "anomalytype").agg(
        count("*").alias("anomaly_count"),
        count_distinct("storeid").alias("stores"),
        F.sum("salesamount").cast("double").alias("affected_sales"),
    )
    # Anomaly types are free text, so cardinality is too high for a window partitioned by month.
    monthly_totals = anomalies.groupBy("order_month").agg(
        count("*").alias("month_count")
    )
    month_share = safe_divide("anomaly_count", "month_count").alias("month_share")
    return join_on(causes, monthly_totals, ["order_month"]).select(
        *causes.columns, month_share
    )


def rolling_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day rolling anomaly rates from the fact archive in ``data_dir``."""
    return compute_rolling_anomaly_rates(archived_facts(spark, data_dir))


def anomaly_day_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales on anomaly days and normal days from the fact archive in ``data_dir``."""
    return compute_sales_impact(archived_facts(spark, data_dir))


def anomaly_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive anomaly days from the fact archive in ``data_dir``."""
    return find_anomaly_streaks(archived_facts(spark, data_dir))


def anomaly_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomaly causes from the fact archive in ``data_dir``."""
    return summarize_anomaly_causes(archived_facts(spark, data_dir))
