"""Forecast each store's daily sales.

A single store's daily sales are too noisy to model, so seasonality is estimated chain-wide:

    forecast = chain's median weekly sales x weekday's share of a week x store's share of the chain

The median is taken over recent weeks and is robust to short seasonal peaks. A store's share is
computed over the months in which it traded, so a closure does not dilute it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    when,
)

from storelake.functions.columns import zero_if_null, safe_divide
from storelake.operators.joins import join_on
from storelake.plans.facts import archived_facts
from storelake.plans.kpis import aggregate_store_daily
from storelake.runtime import materialize


def forecast_stores(
    facts: DataFrame, start_date: date, horizon_days: int = 14, lookback_weeks: int = 26
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for every store with earlier sales.

    The forecast uses only rows before ``start_date``. Any remaining rows supply ``actual_sales``.
    """
    daily_sales = materialize(
        aggregate_store_daily(facts.filter("storeid IS NOT NULL")).select(
            "storeid", "order_month", "order_date", zero_if_null("sales").alias("sales")
        )
    )
    history = daily_sales.filter(col("order_date") < start_date)
    weekday = F.weekday("order_date")
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    expected_sales = col("share") * col("weekday_sales")[weekday]
    return (
        _compute_store_shares(history)
        .withColumn(
            "weekday_sales",
            _forecast_chain_by_weekday(history, start_date, lookback_weeks).scalar(),
        )
        .withColumn("order_date", explode(forecast_dates))
        .join(
            daily_sales.filter(col("order_date") >= start_date),
            ["storeid", "order_date"],
            "left",
        )
        .select(
            "storeid",
            "order_date",
            zero_if_null("sales").cast("double").alias("actual_sales"),
            greatest(expected_sales, lit(0.0)).alias("forecast_sales"),
        )
    )


def _compute_store_shares(history: DataFrame) -> DataFrame:
    store_monthly = history.groupBy("storeid", "order_month").agg(
        F.sum("sales").alias("own")
    )
    chain_monthly = store_monthly.groupBy("order_month").agg(
        F.sum("own").alias("chain")
    )
    by_store = join_on(store_monthly, chain_monthly, ["order_month"]).groupBy("storeid")
    return by_store.agg(safe_divide(F.sum("own"), F.sum("chain")).alias("share"))


def _forecast_chain_by_weekday(
    history: DataFrame, start_date: date, lookback_weeks: int
) -> DataFrame:
    """Return one row with an array of expected chain-wide sales per weekday, Monday first."""
    weeks_back = floor((datediff(lit(start_date), "order_date") - 1) / 7).alias(
        "weeks_back"
    )
    weekday_cols = [f"day_{weekday}" for weekday in range(7)]
    weekly_sales = history.groupBy(weeks_back).agg(
        F.sum("sales").alias("week"),
        *[
            F.sum(when(F.weekday("order_date") == weekday, col("sales"))).alias(name)
            for weekday, name in enumerate(weekday_cols)
        ],
    )
    weekly_median = median(when(col("weeks_back") < lookback_weeks, col("week")))
    return weekly_sales.agg(
        array(
            *[
                weekly_median * safe_divide(F.sum(name), F.sum("week"))
                for name in weekday_cols
            ]
        )
    )


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales for 16-29 February 2024 from the archived facts."""
    return forecast_stores(archived_facts(spark, data_dir), date(2024, 2, 16))
