"""Roll back bad loads from every layer, as if they had never been ingested."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storelake.lake import DEVICE_TABLE, SALES_TABLE, Lake
from storelake.plans.closed_loads import LOAD_ID_COLUMNS, close_loads
from storelake.plans.filing import apply_fact_changes, find_duplicates_of
from storelake.plans.gold import read_gold
from storelake.plans.incremental import (
    FEEDS,
    append_bronze_batch,
    update_fact_table,
    update_layers,
)
from storelake.runtime import ScratchDir, run_concurrently
from storelake.sources.datasets import read_landed_feeds, read_dataset
from storelake.sources.device_files import records_of_lines
from storelake.streaming.landing import decode_sales_with_load_date
from storelake.tables.loads import Load, append_backlog
from storelake.tables.merges import delete_rows, in_values


def withdraw_loads(
    lake: Lake, sales_days: Collection[date] = (), device_files: Collection[str] = ()
) -> None:
    """Withdraw the sales messages enqueued on ``sales_days`` and the readings in ``device_files``.

    Identical rows from other loads are retained, and a duplicate that was dropped in favor of a
    withdrawn row is restored if it is still in bronze. Only the affected orders are rejoined. The
    loads are deleted from bronze last, so an interrupted withdrawal can be rerun to completion.
    """
    load_ids = {
        SALES_TABLE: list(map(str, sales_days)),
        DEVICE_TABLE: list(device_files),
    }
    load_id_dfs = {
        feed: lake.spark.tvf.explode(lit(load_ids[feed]).cast("array<string>")).toDF(
            column
        )
        for feed, column in LOAD_ID_COLUMNS.items()
    }
    for feed in FEEDS:
        close_loads(lake, feed, load_id_dfs[feed], "withdrawn")
    update_fact_table(lake)

    with ScratchDir(lake.spark) as scratch:
        withdrawn, restored = {}, {}
        for feed in FEEDS:
            bronze_df, is_withdrawn = lake.bronze(feed).read(), in_values(
                LOAD_ID_COLUMNS[feed], load_ids[feed]
            )
            withdrawn[feed] = scratch.save(bronze_df.filter(is_withdrawn))
            duplicates = find_duplicates_of(
                feed, withdrawn[feed], bronze_df.filter(~is_withdrawn), scratch
            )
            restored[feed] = scratch.save(duplicates)
        apply_fact_changes(lake, restored, withdrawn)
    delete_tasks = [
        partial(delete_rows, lake.bronze(feed), load_id_dfs[feed]) for feed in FEEDS
    ]
    run_concurrently(lake.spark, *delete_tasks)
    update_layers(lake)


def bad_load_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data directory's gold tables after withdrawing one sales day and one device file."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    sales, readings = read_landed_feeds(spark, data_dir)
    append_bronze_batch(
        lake,
        sales.withColumn("load_date", lit(None).cast("date")),
        readings.withColumn("file_name", lit(None).cast("string")),
        Load("landed"),
    )

    def ingest_backlog(feed: str, df: DataFrame) -> None:
        append_backlog(lake.bronze(feed), df, "arriving", LOAD_ID_COLUMNS[feed])

    messages = decode_sales_with_load_date(
        read_dataset(spark, data_dir, "sales_messages")
    )
    lines = read_dataset(spark, data_dir, "device_csv_lines")
    with ScratchDir(spark) as scratch:
        # The backlog is read twice, and materializing messages is cheaper than decoding them again.
        run_concurrently(
            spark,
            lambda: ingest_backlog(SALES_TABLE, scratch.save(messages)),
            lambda: ingest_backlog(DEVICE_TABLE, records_of_lines(lines)),
        )
    update_layers(lake)
    withdraw_loads(lake, [date(2024, 6, 7)], ["devices_00002.csv"])
    return read_gold(lake)
