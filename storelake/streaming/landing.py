"""Stream the sales and device feeds into bronze with exactly-once semantics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.times import day_of
from storelake.lake import DEVICE_TABLE, SALES_TABLE, Lake
from storelake.plans.closed_loads import exclude_closed_loads
from storelake.schemas import RECORD_COLUMNS
from storelake.sources.datasets import stream_dataset
from storelake.sources.device_files import DeviceFiles
from storelake.sources.messages import decode_messages
from storelake.streaming.sinks import append_stream


def decode_sales_with_load_date(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message and add its UTC enqueue date as ``load_date``."""
    return decode_messages(
        messages, keep=[day_of("enqueued_at").alias("load_date"), *keep]
    )


def land_sales_messages(
    lake: Lake, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append decoded messages to the bronze sales table. Malformed ones get null record fields."""
    table = lake.bronze(SALES_TABLE)
    filter_batch = partial(exclude_closed_loads, lake, SALES_TABLE)
    return append_stream(
        decode_sales_with_load_date(messages),
        table,
        lake.checkpoint(table),
        interval,
        filter_batch,
    )


def land_device_files(
    lake: Lake, files: DeviceFiles, interval: str | None = None
) -> StreamingQuery:
    """Incrementally append new CSV files to the bronze device table, avoiding a full reload."""

    def filter_batch(batch: DataFrame) -> DataFrame:
        files.refuse_hidden_files(lake.spark)
        return exclude_closed_loads(lake, DEVICE_TABLE, batch)

    table = lake.bronze(DEVICE_TABLE)
    return append_stream(
        files.stream(lake.spark), table, lake.checkpoint(table), interval, filter_batch
    )


def bronze_sales_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker messages in ``data_dir`` into bronze and return the sales records."""
    lake = Lake.for_one_run(spark)
    land_sales_messages(lake, stream_dataset(spark, data_dir, "sales_messages"))
    return lake.bronze(SALES_TABLE).read().select(*RECORD_COLUMNS)
