"""Maintain the current version of each order by upserting its latest broker message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from storelake.functions.parsing import parse_timestamp
from storelake.functions.retail import UNKNOWN_PRODUCT
from storelake.lake import Lake
from storelake.operators.conform import with_order_date
from storelake.operators.dedup import keep_first
from storelake.plans.cleaning import clean_sales
from storelake.runtime import ScratchDir
from storelake.schemas import MESSAGE_ORDER, RECORD_COLUMNS
from storelake.sources.datasets import read_dataset
from storelake.sources.messages import decode_messages
from storelake.tables.merges import replace_rows
from storelake.tables.table import Table

CURRENT_ORDERS_TABLE = "current_orders"


def initialize_current_orders(lake: Lake, sales: DataFrame) -> Table:
    """Initialize the table from the cleaned landed sales, with null message metadata."""
    orders = clean_sales(sales.filter("orderid IS NOT NULL")).withColumns(
        {
            "enqueued_at": lit(None).cast("timestamp_ntz"),
            "partition_id": lit(None).cast("bigint"),
            "sequence_no": lit(None).cast("bigint"),
            "origin": lit("kept"),
        }
    )
    partition_columns = lake.period_layout("order_date")
    return lake.silver(CURRENT_ORDERS_TABLE).recreate(
        with_order_date(orders), partition_columns
    )


def upsert_messages(lake: Lake, messages: DataFrame) -> Table:
    """Upsert the latest message for each order, replacing the whole row on a match.

    Each row stores the version of its source message and is only replaced by a newer one, so
    batches are idempotent and can be applied in any order. ``origin`` is set to ``updated`` for
    orders from the initial load and ``inserted`` for all others.
    """
    table = lake.silver(CURRENT_ORDERS_TABLE).recover()
    decoded = decode_messages(messages, keep=MESSAGE_ORDER).filter(
        "orderid IS NOT NULL"
    )
    latest = with_order_date(
        keep_first(decoded, ["orderid"], [desc(name) for name in MESSAGE_ORDER])
        .fillna({"product": UNKNOWN_PRODUCT})
        .withColumn("ordertime", parse_timestamp("ordertime"))
    )
    version = struct(*MESSAGE_ORDER)
    stored_state = struct(version.alias("version"), "origin", "order_date").alias(
        "stored"
    )
    is_initial_order = col("stored.origin").isin("kept", "updated")

    with ScratchDir(lake.spark) as scratch:
        latest = scratch.save(latest)
        # Materialize the IDs separately so the planner can tell if they fit in a broadcast join.
        order_ids = scratch.save(latest.select("orderid"))
        existing = (
            table.read()
            .join(order_ids, "orderid", "semi")
            .select("orderid", stored_state)
        )
        upserts = scratch.save(
            latest.join(existing, "orderid", "left")
            .filter(col("stored").isNull() | (version > col("stored.version")))
            .withColumn(
                "origin", when(is_initial_order, "updated").otherwise("inserted")
            )
        )
        # A corrected timestamp can move an order to another date, so both dates are in scope.
        previous_keys = upserts.filter("stored IS NOT NULL").select(
            "orderid", "stored.order_date"
        )
        affected_keys = upserts.select("orderid", "order_date").union(previous_keys)
        return replace_rows(table, affected_keys, upserts.drop("stored"))


def current_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data directory's landed orders after upserting its broker messages."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    initialize_current_orders(lake, read_dataset(spark, data_dir, "sales_events"))
    table = upsert_messages(lake, read_dataset(spark, data_dir, "sales_messages"))
    return table.read().select(*RECORD_COLUMNS, "enqueued_at", "origin")
