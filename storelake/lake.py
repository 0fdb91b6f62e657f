"""A medallion data lake with bronze, silver and gold schemas under one root directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from storelake.runtime import get_shared_temp_dir, unique_name
from storelake.settings import DEFAULT_RULES, LakeSettings, BusinessRules
from storelake.tables.table import Table

LAYERS = ("bronze", "silver", "gold")

# Core tables that feed the downstream layers.
SALES_TABLE = "sales_events"
DEVICE_TABLE = "device_readings"
WAREHOUSE_TABLE = "warehouse_orders"
FACT_TABLE = "sales_fact"

# Silver control tables that track the progress of incremental updates.
MERGED_LOADS_TABLE = "merged_loads"
CHANGED_DAYS_TABLE = "changed_days"
STALE_COPIES_TABLE = "stale_copy_partitions"

# Silver copies of the feeds, partitioned by day, used to find join matches for late-arriving rows.
DAY_PARTITIONED_TABLES = {SALES_TABLE: "sales_by_day", DEVICE_TABLE: "readings_by_day"}


@dataclass(frozen=True)
class Lake:
    """Resolves tables and streaming checkpoint locations from the settings."""

    spark: SparkSession
    settings: LakeSettings
    rules: BusinessRules = DEFAULT_RULES

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, partition_by_period: bool = False, **overrides: object
    ) -> Self:
        """Create an empty lake in the shared temp directory, with schemas unique to this run."""
        name = unique_name("lake")
        lake_settings = LakeSettings(
            root=f"{get_shared_temp_dir(spark)}/{name}",
            schemas={layer: f"{name}_{layer}" for layer in LAYERS},
            partition_by_period=partition_by_period,
            **overrides,
        )
        return cls(spark, lake_settings)

    def table(self, layer: str, name: str) -> Table:
        """Return a table by layer and default name, applying any configured name overrides."""
        return Table(
            self.spark,
            schema=self.settings.schemas.get(layer, layer),
            name=self.settings.tables.get(name, name),
            schema_location=f"{self.settings.root}/{layer}",
            file_format=self.settings.file_format,
            catalog=self.settings.catalog,
        )

    def bronze(self, name: str) -> Table:
        """Return a table in the bronze (raw) layer."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a table in the silver (cleaned) layer."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a table in the gold (reporting) layer."""
        return self.table("gold", name)

    def tables(self, layer: str) -> list[Table]:
        """List all tables in a layer, first completing any interrupted writes to them."""
        return self.table(layer, "any").siblings()

    def period_layout(self, period_col: str) -> tuple[str, ...]:
        """Return the partition columns: ``period_col`` if partitioning by period, else none."""
        return (period_col,) if self.settings.partition_by_period else ()

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to ``table``."""
        return f"{self.settings.root}/checkpoints/{table.schema}.{table.name}"
