"""Ingest the sales feed in daily loads by broker date, recording load statistics in a ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
)

from storelake.functions.columns import zero_if_null
from storelake.lake import SALES_TABLE, Lake
from storelake.operators.joins import join_on
from storelake.plans.closed_loads import exclude_closed_loads
from storelake.runtime import ScratchDir
from storelake.schemas import MESSAGE_KEY, RECORD_COLUMNS
from storelake.sources.datasets import read_dataset
from storelake.streaming.landing import decode_sales_with_load_date
from storelake.tables.loads import Load, append_load, create_load_table
from storelake.tables.merges import in_values, collect_distinct_periods
from storelake.tables.table import Table

LEDGER_TABLE = "sales_load_ledger"

_LOAD_SOURCE = "broker_days"


def land_broker_days(lake: Lake, messages: DataFrame) -> Table:
    """Append each UTC day of ``messages`` as one load, in date order, and return the ledger.

    Pass only complete days: once recorded, a day is skipped. Only the ledger is read, so the amount
    of bronze history does not matter. A day is recorded after its rows are stored, and appending a
    load is idempotent, so an interrupted call can be retried.
    """
    sales = exclude_closed_loads(
        lake, SALES_TABLE, decode_sales_with_load_date(messages, keep=MESSAGE_KEY)
    )
    bronze = create_load_table(
        lake.bronze(SALES_TABLE), sales.drop(*MESSAGE_KEY).schema
    )
    ledger = lake.bronze(LEDGER_TABLE).recover()
    ledger.create(_build_ledger_entries(sales, earlier=None).schema, ["load_date"])

    recorded = {day for (day,) in ledger.partitions()}
    with ScratchDir(lake.spark) as scratch:
        pending_sales = scratch.save(
            sales.filter(~in_values("load_date", recorded)), ["load_date"]
        )
        days = sorted(collect_distinct_periods(pending_sales, "load_date"))
        if days and recorded and days[0] < max(recorded):
            raise ValueError(
                f"the load of {days[0]} comes after that of {max(recorded)}"
            )
        for day in map(date.fromisoformat, days):
            batch_df = pending_sales.filter(col("load_date") == day).drop(*MESSAGE_KEY)
            append_load(bronze, batch_df, Load(_LOAD_SOURCE, day.toordinal()))
        return ledger.overwrite_partitions(
            scratch.save(_build_ledger_entries(pending_sales, ledger.read()))
        )


def _build_ledger_entries(sales: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Build one row per day and broker partition, continuing cumulative metrics from ``earlier``."""
    is_all_null = coalesce(
        *[col(name).cast("string") for name in RECORD_COLUMNS]
    ).isNull()
    daily_stats = sales.groupBy("load_date", "partition_id").agg(
        count("*").alias("row_count"),
        count_distinct("sequence_no").alias("messages"),
        count_if(is_all_null).alias("null_rows"),
        F.min("sequence_no").alias("min_sequence_no"),
        F.max("sequence_no").alias("max_sequence_no"),
    )
    prior_stats = (daily_stats.limit(0) if earlier is None else earlier).groupBy(
        "partition_id"
    )
    prior_stats = prior_stats.agg(
        F.max("max_sequence_no").alias("_mark"), F.sum("row_count").alias("_rows")
    )
    running_window = Window.partitionBy("partition_id").orderBy("load_date")
    return join_on(daily_stats, prior_stats, ["partition_id"], "left").select(
        *daily_stats.columns,
        greatest("_mark", F.max("max_sequence_no").over(running_window)).alias(
            "high_water_mark"
        ),
        (zero_if_null("_rows") + F.sum("row_count").over(running_window)).alias(
            "total_rows"
        ),
    )


def bronze_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a data folder's broker messages day by day and return the ledger."""
    messages = read_dataset(spark, data_dir, "sales_messages")
    entries = land_broker_days(Lake.for_one_run(spark), messages).read()
    return entries.select("load_date", *entries.drop("load_date").columns)
