"""Streaming sales jobs: order deduplication and daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from storelake.lake import Lake
from storelake.plans.facts import prepare_kpi_input
from storelake.plans.gold import DAILY_SALES_TABLE
from storelake.schemas import MESSAGE_KEY
from storelake.sources.datasets import stream_dataset
from storelake.sources.messages import decode_messages
from storelake.streaming.dedup import deduplicate_stream
from storelake.streaming.sinks import append_stream, upsert_stream
from storelake.tables.loads import read_records

UNIQUE_ORDERS_TABLE = "unique_orders"


def deduplicate_order_stream(
    lake: Lake, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append one complete message per order, dropping redeliveries and resends however late."""
    orders = decode_messages(messages, keep=MESSAGE_KEY).filter("orderid IS NOT NULL")
    table = lake.silver(UNIQUE_ORDERS_TABLE)
    return append_stream(
        deduplicate_stream(orders, ["orderid"]), table, lake.checkpoint(table), interval
    )


def track_daily_sales(
    lake: Lake, facts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily regional sales table. Late rows update the totals for their order date.

    Streaming aggregations do not support exact distinct counts, so one extra marker row per order,
    day and region is unioned into the input and counted. A table populated by a batch job is
    rejected, because the streaming totals would not include its rows.
    """
    keys = ["order_date", "region"]
    sales = prepare_kpi_input(facts)
    distinct_orders = deduplicate_stream(
        sales.filter("orderid IS NOT NULL").select(*keys, "orderid")
    )
    totals = (
        sales.select(*keys, "salesamount", "quantity")
        .unionByName(distinct_orders, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("salesamount").cast("double").alias("total_sales"),
            F.sum("quantity").alias("total_units_sold"),
            count("orderid").alias("distinct_orders"),
        )
    )
    table = lake.gold(DAILY_SALES_TABLE)
    partition_cols = lake.period_layout("order_date")
    return upsert_stream(
        totals, table, lake.checkpoint(table), keys, partition_cols, interval
    )


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker messages in ``data_dir`` and return one message per order."""
    lake = Lake.for_one_run(spark)
    deduplicate_order_stream(lake, stream_dataset(spark, data_dir, "sales_messages"))
    return read_records(lake.silver(UNIQUE_ORDERS_TABLE))


def stream_daily_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived facts in ``data_dir`` and return the daily regional sales table."""
    lake = Lake.for_one_run(spark)
    track_daily_sales(lake, stream_dataset(spark, data_dir, "fact_archive"))
    return lake.gold(DAILY_SALES_TABLE).read()
