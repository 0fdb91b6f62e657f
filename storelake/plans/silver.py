"""Silver transform job: build the fact table and its partitioned and clustered copies."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
)

from storelake.functions.columns import zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.lake import (
    CHANGED_DAYS_TABLE,
    DEVICE_TABLE,
    FACT_TABLE,
    DAY_PARTITIONED_TABLES,
    MERGED_LOADS_TABLE,
    SALES_TABLE,
    STALE_COPIES_TABLE,
    Lake,
)
from storelake.operators.conform import conform_names, with_order_date
from storelake.plans.closed_loads import has_expired_loads
from storelake.plans.facts import FACT_COLUMNS, KPI_COLUMN_RENAMES, build_fact_rows
from storelake.runtime import run_concurrently
from storelake.schemas import RECORD_COLUMNS
from storelake.sources.datasets import get_dataset_feed
from storelake.tables.inspection import union_with_labels
from storelake.tables.layout import (
    coalesce_for_write,
    list_data_files,
    cluster_by_zorder,
    write_clustered,
    write_partitioned,
)
from storelake.tables.merges import in_partitions
from storelake.tables.table import Partition, Table, get_partitions

REGION_COPY_TABLE = "sales_fact_by_region"
CLUSTERED_COPY_TABLE = "sales_fact_clustered"

REGION_DAY = ("region", "order_date")
CLUSTER_COLUMNS = ("storeid", "productcategory")


def read_all_records(lake: Lake, feed: str) -> DataFrame:
    """Read a feed's bronze records, plus its silver records to cover any expired loads."""
    records = lake.bronze(feed).read().select(*RECORD_COLUMNS)
    if not has_expired_loads(lake):
        return records
    return records.union(
        lake.silver(DAY_PARTITIONED_TABLES[feed])
        .recover()
        .read()
        .select(*RECORD_COLUMNS)
    )


def build_fact_table(lake: Lake) -> Table:
    """Recreate the fact table from both feeds, as returned by ``read_all_records``."""
    sales = read_all_records(lake, SALES_TABLE)
    readings = read_all_records(lake, DEVICE_TABLE)
    return write_fact_table(
        lake, build_fact_rows(sales, readings, lake.rules.categories)
    )


def write_fact_table(lake: Lake, facts: DataFrame) -> Table:
    """Recreate the fact table from ``facts``.

    This invalidates the incremental update state, so the state tables are dropped first.
    """
    for state_table in (MERGED_LOADS_TABLE, CHANGED_DAYS_TABLE, STALE_COPIES_TABLE):
        lake.silver(state_table).recover().drop()
    partition_columns = lake.period_layout("order_date")
    return lake.silver(FACT_TABLE).recreate(
        with_order_date(facts) if partition_columns else facts, partition_columns
    )


def build_region_copy(lake: Lake) -> Table:
    """Copy the stored fact table, partitioned by region."""
    facts = lake.silver(FACT_TABLE).for_copying().read().select(*FACT_COLUMNS)
    return write_partitioned(
        lake.silver(REGION_COPY_TABLE), facts, ["region"], coalesce_for_write
    )


def build_clustered_copy(lake: Lake) -> Table:
    """Copy the fact table, partitioned by region and date and Z-ordered by store and category."""
    facts = with_order_date(
        conform_names(lake.silver(FACT_TABLE).read(), KPI_COLUMN_RENAMES)
    )
    return write_clustered(
        lake.silver(CLUSTERED_COPY_TABLE), facts, REGION_DAY, CLUSTER_COLUMNS
    )


def build_copies(lake: Lake) -> None:
    """Write both copies of the stored fact table concurrently."""
    run_concurrently(
        lake.spark, lambda: build_clustered_copy(lake), lambda: build_region_copy(lake)
    )


def update_copies(lake: Lake) -> None:
    """Overwrite the partitions of both copies whose fact rows have changed.

    Partitions are rebuilt from the fact table, so an interrupted update is safe to rerun. The first
    call builds the copies in full.
    """
    state_table = lake.silver(STALE_COPIES_TABLE).recover()
    fact_table = lake.silver(FACT_TABLE).recover()

    def replace_partitions(
        name: str, source: Table, stale: set[Partition], prepare: Callable
    ) -> None:
        table = lake.silver(name).recover()
        partition_columns = table.details().partition_columns
        df = source.read().withColumn("region", nullif("region", lit("")))
        df = df.filter(in_partitions(partition_columns, stale))
        table.overwrite_partitions(prepare(df, partition_columns), arranged=True)
        table.drop_partitions(stale - get_partitions(df, partition_columns))

    def prepare_region_copy(
        df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        return coalesce_for_write(df.select(*FACT_COLUMNS), partition_columns)

    def prepare_clustered_copy(
        df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        return cluster_by_zorder(
            conform_names(df, KPI_COLUMN_RENAMES), partition_columns, CLUSTER_COLUMNS
        )

    if not state_table.exists():
        build_copies(lake)
    elif region_days := get_partitions(state_table.read(), REGION_DAY):
        regions = {partition[:1] for partition in region_days}
        run_concurrently(
            lake.spark,
            lambda: replace_partitions(
                REGION_COPY_TABLE,
                fact_table.for_copying(),
                regions,
                prepare_region_copy,
            ),
            lambda: replace_partitions(
                CLUSTERED_COPY_TABLE, fact_table, region_days, prepare_clustered_copy
            ),
        )
    state_table.overwrite(fact_table.read().select(*REGION_DAY).limit(0))


def build_silver(lake: Lake) -> None:
    """Write the fact table, then both copies from it."""
    build_fact_table(lake)
    build_copies(lake)


def build_silver_report(lake: Lake) -> DataFrame:
    """Report the partitioning, counts and size of each silver table. The row counts must match."""
    tables = {
        "fact": FACT_TABLE,
        "by_region": REGION_COPY_TABLE,
        "clustered": CLUSTERED_COPY_TABLE,
    }
    return union_with_labels(
        {label: _describe_table(lake.silver(name)) for label, name in tables.items()}
    )


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    file_stats = list_data_files(table).agg(
        struct(
            count("*").alias("file_count"),
            zero_if_null(F.sum("file_size")).alias("size_bytes"),
        )
    )
    counts = df.agg(
        lit(",".join(table.details().partition_columns)).alias("partition_columns"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        count_distinct("orderid").alias("distinct_orders"),
        count_if(col("anomalyflag_sales") == 1).alias("anomaly_rows"),
    )
    return counts.withColumn("files", file_stats.scalar()).select(
        *counts.columns, "files.*"
    )


def drill_down(
    clustered: DataFrame,
    region: str,
    start_date: date,
    end_date: date,
    store_id: int,
    category: str,
) -> DataFrame:
    """Aggregate daily metrics for one store and category.

    On the clustered copy, the region and date filters prune partitions, and the store and category
    filters skip files.
    """
    filtered = clustered.filter(
        (col("region") == region)
        & col("order_date").between(start_date, end_date)
        & (col("storeid") == store_id)
        & (col("productcategory") == category)
    )
    return filtered.groupBy("order_date").agg(
        count("*").alias("row_count"),
        count_distinct("orderid").alias("distinct_orders"),
        F.sum("anomalyflag_sales").alias("anomaly_count"),
        F.sum(to_decimal_amount("salesamount")).cast("double").alias("total_sales"),
    )


def create_lake_from_feeds(spark: SparkSession, data_dir: str) -> Lake:
    """Create a single-run lake that reads a data directory's landed feeds in place as bronze."""
    lake = Lake.for_one_run(spark)
    lake.bronze(SALES_TABLE).attach(get_dataset_feed(data_dir, "sales_events").path)
    lake.bronze(DEVICE_TABLE).attach(get_dataset_feed(data_dir, "device_readings").path)
    return lake


def silver_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a data directory's landed feeds."""
    return build_fact_table(create_lake_from_feeds(spark, data_dir)).read()


def silver_region_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region-partitioned copy from a data directory's landed feeds."""
    lake = create_lake_from_feeds(spark, data_dir)
    build_fact_table(lake)
    return build_region_copy(lake).read().select(*FACT_COLUMNS)


def silver_clustered_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustered copy from a data directory's landed feeds."""
    lake = create_lake_from_feeds(spark, data_dir)
    build_fact_table(lake)
    columns = [KPI_COLUMN_RENAMES.get(name, name) for name in FACT_COLUMNS]
    return build_clustered_copy(lake).read().select(*columns, "order_date")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on a data directory's landed feeds and report on its three tables."""
    lake = create_lake_from_feeds(spark, data_dir)
    build_silver(lake)
    return build_silver_report(lake)


def clustered_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the clustered copy for Electronics at store 1 in the North region in April 2024."""
    clustered = silver_clustered_copy(spark, data_dir)
    return drill_down(
        clustered, "North", date(2024, 4, 1), date(2024, 4, 30), 1, "Electronics"
    )
