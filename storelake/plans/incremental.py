"""Incrementally update the silver and gold tables from new bronze loads.

Small silver state tables track progress: the loads already merged into the fact table, and the
partitions changed since gold and the fact table copies were refreshed. Work is marked pending before
it starts and complete after it ends. Every step is idempotent, so an interrupted update can be rerun.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from storelake.functions.times import start_of_month
from storelake.lake import (
    CHANGED_DAYS_TABLE,
    DEVICE_TABLE,
    FACT_TABLE,
    MERGED_LOADS_TABLE,
    SALES_TABLE,
    Lake,
)
from storelake.operators.conform import conform_names
from storelake.plans.facts import FACT_COLUMNS, KPI_COLUMN_RENAMES
from storelake.plans.filing import apply_fact_changes, initialize_facts
from storelake.plans.gold import GOLD_TABLES, build_gold, publish_kpis, read_gold
from storelake.plans.silver import (
    CLUSTERED_COPY_TABLE,
    REGION_COPY_TABLE,
    update_copies,
)
from storelake.runtime import run_concurrently
from storelake.sources.datasets import read_landed_feeds, read_dataset
from storelake.sources.device_files import records_of_lines
from storelake.sources.messages import decode_messages
from storelake.tables.inspection import union_with_labels
from storelake.tables.loads import Load, append_load, in_load_range, get_latest_loads
from storelake.tables.merges import (
    in_values,
    collect_distinct_periods,
    overwrite_periods,
)
from storelake.tables.owners import clear_owner

FEEDS = (SALES_TABLE, DEVICE_TABLE)


def update_fact_table(lake: Lake) -> None:
    """Merge new bronze loads into the fact table. The first call builds it.

    The result equals a full build over both feeds: a late reading can match an old sale, and a new
    duplicate that supersedes an existing record replaces or removes that record's fact rows.
    """
    if not lake.settings.partition_by_period:
        raise ValueError("incremental updates need a lake with partition_by_period")
    state_table = lake.silver(MERGED_LOADS_TABLE).recover()
    latest_loads = {
        feed: get_latest_loads(lake.bronze(feed).recover()) for feed in FEEDS
    }
    if state_table.exists():
        merged_loads = {feed: {} for feed in FEEDS}
        for feed, source, load_no in state_table.read().collect():
            merged_loads[feed][source] = load_no
        if merged_loads == latest_loads:
            return
        is_new = {
            feed: in_load_range(merged_loads[feed], latest_loads[feed])
            for feed in FEEDS
        }
        apply_fact_changes(
            lake,
            {feed: lake.bronze(feed).read().filter(is_new[feed]) for feed in FEEDS},
        )
    else:
        initialize_facts(lake)
    high_water_marks = [
        (feed, *mark) for feed in FEEDS for mark in latest_loads[feed].items()
    ]
    entries = array(*[struct(*map(lit, mark)) for mark in high_water_marks])
    entries_type = "array<struct<feed: string, load_source: string, load_no: bigint>>"
    state_table.overwrite(lake.spark.tvf.inline(entries.cast(entries_type)))


def get_stale_periods(lake: Lake) -> Mapping[str, set[str | None]]:
    """Return the days and months in which gold lags the fact table, keyed by period column."""
    days = (
        lake.silver(CHANGED_DAYS_TABLE)
        .read()
        .withColumn("order_month", start_of_month("order_date"))
    )
    return {
        column: collect_distinct_periods(days, column)
        for column in ("order_date", "order_month")
    }


def update_gold(lake: Lake) -> None:
    """Overwrite the days and months of the gold tables in which the fact table has changed.

    Months are recomputed in full, because distinct order counts are not additive and one store's
    change can affect the tiers and scores of others. The first call builds the tables.
    """
    state_table = lake.silver(CHANGED_DAYS_TABLE).recover()
    facts = lake.silver(FACT_TABLE).recover().read()
    if not state_table.exists():
        build_gold(lake)
    elif state_table.has_rows():
        stale_periods = get_stale_periods(lake)

        def overwrite_stale_periods(name: str, df: DataFrame) -> None:
            column = GOLD_TABLES[name]
            overwrite_periods(
                clear_owner(lake.gold(name)), column, stale_periods[column], df
            )

        in_stale_months = in_values(
            start_of_month("order_date"), stale_periods["order_month"]
        )
        publish_kpis(lake, facts.filter(in_stale_months), overwrite_stale_periods)
    state_table.overwrite(facts.select("order_date").limit(0))


def update_layers(lake: Lake) -> None:
    """Merge new bronze loads into the fact table, its two copies and the gold tables."""
    update_fact_table(lake)
    run_concurrently(
        lake.spark, partial(update_copies, lake), partial(update_gold, lake)
    )


def update_silver(lake: Lake) -> None:
    """Merge new bronze loads into the fact table and its two copies."""
    update_fact_table(lake)
    update_copies(lake)


def append_bronze_batch(
    lake: Lake, sales: DataFrame, readings: DataFrame, load: Load
) -> None:
    """Append a batch of landed sales and readings to bronze, once per ``load``."""
    run_concurrently(
        lake.spark,
        lambda: append_load(lake.bronze(SALES_TABLE), sales, load),
        lambda: append_load(lake.bronze(DEVICE_TABLE), readings, load),
    )


def create_lake_with_pending_batch(
    spark: SparkSession, data_dir: str, *build_steps: Callable[[Lake], None]
) -> Lake:
    """Build a lake from a data folder's landed feeds, with its incoming feeds pending in bronze."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    append_bronze_batch(lake, *read_landed_feeds(spark, data_dir), Load("delivery", 0))
    for build in build_steps:
        build(lake)
    sales = decode_messages(read_dataset(spark, data_dir, "sales_messages"))
    readings = records_of_lines(read_dataset(spark, data_dir, "device_csv_lines"))
    append_bronze_batch(lake, sales, readings.drop("file_name"), Load("delivery", 1))
    return lake


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a data folder's landed feeds, then merge its incoming feeds."""
    lake = create_lake_with_pending_batch(spark, data_dir, update_fact_table)
    update_fact_table(lake)
    return lake.silver(FACT_TABLE).read().select(*FACT_COLUMNS)


def silver_copies_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both read-optimized fact table copies after merging a data folder's incoming feeds."""
    lake = create_lake_with_pending_batch(spark, data_dir, update_silver)
    update_silver(lake)
    names = {"by_region": REGION_COPY_TABLE, "clustered": CLUSTERED_COPY_TABLE}
    copies = {
        label: conform_names(lake.silver(names[label]).read(), KPI_COLUMN_RENAMES)
        for label in names
    }
    columns = [KPI_COLUMN_RENAMES.get(name, name) for name in FACT_COLUMNS]
    return union_with_labels(copies).select("table_name", *columns, "order_date")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from a data folder's landed feeds, then refresh it with the incoming feeds."""
    lake = create_lake_with_pending_batch(
        spark, data_dir, update_fact_table, update_gold
    )
    update_fact_table(lake)
    update_gold(lake)
    return read_gold(lake)
