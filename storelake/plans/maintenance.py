"""Table maintenance for a data directory: schema evolution, layout reports and previews."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from storelake.lake import FACT_TABLE, Lake
from storelake.operators.joins import join_on
from storelake.plans.facts import landed_facts
from storelake.plans.silver import (
    CLUSTERED_COPY_TABLE,
    REGION_DAY,
    build_clustered_copy,
    build_fact_table,
    create_lake_from_feeds,
)
from storelake.runtime import materialize, run_concurrently
from storelake.sources.datasets import read_dataset
from storelake.tables.evolution import SchemaChangeError
from storelake.tables.inspection import preview, union_with_labels
from storelake.tables.layout import profile_layout, profile_skipping, write_partitioned

logger = logging.getLogger(__name__)


def compare_clustering(lake: Lake) -> DataFrame:
    """Compare file skipping between the stored fact table and its Z-ordered copy.

    Each file is reported with its value ranges and skip probabilities, along with the average
    fraction of files in its ``layout`` skipped by a filter on store, category or both.
    """
    tables = {"as_built": FACT_TABLE, "z_order": CLUSTERED_COPY_TABLE}

    def profile_files(layout: str) -> DataFrame:
        table = lake.silver(tables[layout])
        store_col = "storeid" if layout == "z_order" else "storeid_norm"
        stats = profile_skipping(table, [store_col, "productcategory"]).drop(
            *REGION_DAY
        )
        return materialize(
            stats.toDF(*[name.replace(store_col, "storeid") for name in stats.columns])
        )

    profiles = run_concurrently(
        lake.spark, *[partial(profile_files, layout) for layout in tables]
    )
    file_stats = union_with_labels(
        dict(zip(tables, profiles, strict=True)), label="layout"
    )
    filters = {"store": "storeid", "category": "productcategory", "both": "joint"}
    averages = file_stats.groupBy("layout").agg(
        *[
            avg(f"{prefix}_skip_chance").alias(f"files_skipped_by_{name}")
            for name, prefix in filters.items()
        ]
    )
    return join_on(file_stats, averages, ["layout"])


def clustering_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file skipping before and after Z-ordering the facts built from the landed feeds."""
    lake = create_lake_from_feeds(spark, data_dir)
    build_fact_table(lake)
    build_clustered_copy(lake)
    return compare_clustering(lake)


def schema_merge_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of archived facts with current facts, merging the two schemas."""
    table = Lake.for_one_run(spark).silver(FACT_TABLE)
    table.overwrite(read_dataset(spark, data_dir, "fact_archive"))
    return table.overwrite(landed_facts(spark, data_dir), schema_change="merge").read()


def schema_replace_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of archived facts with landed sales, replacing its schema and partitioning.

    A plain overwrite is tried first. Schema enforcement rejects it, so the schema is replaced
    explicitly.
    """
    table = Lake.for_one_run(spark).silver("sales")
    write_partitioned(
        table, read_dataset(spark, data_dir, "fact_archive"), ["productcategory"]
    )
    sales = read_dataset(spark, data_dir, "sales_events")
    try:
        table.overwrite(sales)
    except SchemaChangeError as error:
        logger.info("replacing the schema of %s: %s", table, error)
        write_partitioned(table, sales, ["region"])
    return table.read().select(*sales.columns)


def table_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact archive's file layout, both unpartitioned and partitioned by region."""
    lake = Lake.for_one_run(spark)
    archive = read_dataset(spark, data_dir, "fact_archive")
    tables = run_concurrently(
        spark,
        lambda: lake.silver("plain").overwrite(archive),
        lambda: write_partitioned(lake.silver("by_region"), archive, ["region"]),
    )
    return union_with_labels({table.name: profile_layout(table) for table in tables})


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten rows from each landed feed and from the fact archive in a data directory."""
    names = ("sales_events", "device_readings", "fact_archive")
    return union_with_labels(
        {name: preview(read_dataset(spark, data_dir, name)) for name in names}
    )
