"""Load the current fact rows and the legacy archive into one history table, partitioned by month.

Each month has a partition per origin, so loading one origin never touches the other's rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storelake.lake import Lake
from storelake.operators.conform import conform_types
from storelake.plans.facts import (
    FACT_COLUMNS,
    KPI_COLUMN_RENAMES,
    conform_facts,
    landed_facts,
)
from storelake.sources.datasets import read_dataset
from storelake.tables.layout import repartition_with_salt
from storelake.tables.merges import in_values, collect_distinct_periods
from storelake.tables.table import Table

HISTORY_TABLE = "sales_fact_history"

_PARTITION_COLUMNS = ("order_month", "origin")


def load_current_facts(lake: Lake, facts: DataFrame) -> Table:
    """Replace all rows whose origin is ``current`` with ``facts``."""
    history_df = _to_history_rows(facts, "current")
    table = (
        lake.silver(HISTORY_TABLE)
        .recover()
        .create(history_df.schema, _PARTITION_COLUMNS)
    )
    old_partitions = {
        (month, "current") for month in _get_loaded_months(table, "current")
    }
    return (
        table.rewrite_partitions(history_df, old_partitions)
        if old_partitions
        else table.overwrite_partitions(history_df)
    )


def backfill_archive(
    lake: Lake,
    archive: DataFrame,
    reload: Collection[date] = (),
    months_per_batch: int = 12,
) -> Table:
    """Backfill the archive months missing from the table, and reload the months in ``reload``.

    Each batch scans the archive once and commits whole months, so an interrupted backfill resumes
    where it left off.
    """
    history_df = _to_history_rows(archive, "archive")
    table = (
        lake.silver(HISTORY_TABLE)
        .recover()
        .create(history_df.schema, _PARTITION_COLUMNS)
    )
    available = collect_distinct_periods(history_df, "order_month")
    loaded = _get_loaded_months(table, "archive")
    reload_months = {f"{month:%Y-%m}-01 00:00:00" for month in reload}
    pending = sorted(available - (loaded - reload_months), key=str)
    for start in range(0, len(pending), months_per_batch):
        batch_df = history_df.filter(
            in_values("order_month", pending[start : start + months_per_batch])
        )
        table.overwrite_partitions(
            repartition_with_salt(batch_df, _PARTITION_COLUMNS), arranged=True
        )
    return table.drop_partitions(
        (month, "archive") for month in (reload_months & loaded) - available
    )


def _to_history_rows(facts: DataFrame, origin: str) -> DataFrame:
    conformed_df = conform_types(conform_facts(facts), {"storeid": "bigint"})
    columns = [KPI_COLUMN_RENAMES.get(name, name) for name in FACT_COLUMNS]
    return conformed_df.select(*columns, "order_month", lit(origin).alias("origin"))


def _get_loaded_months(table: Table, origin: str) -> set[str | None]:
    return {month for month, source in table.partitions() if source == origin}


def fact_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from a data folder's current facts and its full archive."""
    lake = Lake.for_one_run(spark)
    load_current_facts(lake, landed_facts(spark, data_dir))
    return backfill_archive(lake, read_dataset(spark, data_dir, "fact_archive")).read()
