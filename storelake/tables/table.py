"""A catalog table abstraction and its write operations.

Every operation is a Spark SQL command on a managed table; no path is deleted directly. File-based
tables have no transactions, so a write that risks data loss first goes to a staging table. Once
that is complete it is marked ready and published. ``Table.recover`` completes an interrupted
publish, so a rerun neither loses nor duplicates rows. Concurrent writers to a table are not
supported.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import Literal, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from storelake.runtime import clone_session
from storelake.tables.evolution import SchemaChangeError, align_to_schema, merge_schema

# One string value per partition column; None represents null.
Partition = tuple[str | None, ...]

OPEN_FILES_PER_TASK = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY_PROPERTY = "storelake.ready"
_PARTITIONS_PER_COMMAND = 500

# With these settings a scan neither splits a file nor packs several into one task.
_TASK_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "64g"
)

# Lets a task write to several partitions concurrently instead of sorting by partition columns.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)
}


def quote_identifier(identifier: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def get_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df``. Empty strings are stored as null."""
    values = [nullif(col(name).cast("string"), lit("")) for name in columns]
    return {tuple(row) for row in df.select(*values).distinct().collect()}


def _build_partition_clauses(
    columns: Sequence[str], partitions: Iterable[Sequence[str | None]]
) -> tuple[str, dict[str, str | None]]:
    """Return parameterized SQL ``PARTITION`` clauses and their parameter values.

    Uses named parameters because Spark misorders positional ones when there are more than four.
    """
    clauses, params = [], {}
    for partition in partitions:
        param_names = [f"value_{len(params) + i}" for i in range(len(columns))]
        params.update(zip(param_names, partition, strict=True))
        pairs = [
            f"{quote_identifier(column)} = :{name}"
            for column, name in zip(columns, param_names, strict=True)
        ]
        clauses.append(f"PARTITION ({', '.join(pairs)})")
    return ", ".join(clauses), params


@dataclass(frozen=True)
class TableDetails:
    """Catalog metadata for a table."""

    file_format: str
    location: str
    partition_columns: tuple[str, ...]
    options: dict[str, str]
    properties: dict[str, str]


@dataclass(frozen=True)
class Table:
    """A table that may not exist yet. Writing it creates its schema, at ``schema_location``."""

    spark: SparkSession
    schema: str
    name: str
    schema_location: str | None = None
    file_format: str = "parquet"
    catalog: str | None = None

    def __str__(self) -> str:
        return f"{self._namespace}.{quote_identifier(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(str(self))

    def has_rows(self) -> bool:
        """Return whether the table exists and has rows. An aborted first write leaves it empty."""
        return self.exists() and not self.read().isEmpty()

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions and streams."""
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def for_copying(self, *, file_by_file: bool = False) -> Self:
        """Return this table bound to a cloned session that preserves row order on write.

        With ``file_by_file``, each input file is read by one task and produces one output file.
        """
        conf = _CONCURRENT_WRITERS_CONF | (_TASK_PER_FILE_CONF if file_by_file else {})
        return replace(self, spark=clone_session(self.spark, conf))

    def details(self) -> TableDetails:
        """Return the table's catalog metadata, including format, location and partitioning."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self} AS JSON").collect()[0][0]
        )
        return TableDetails(
            file_format=metadata["provider"],
            location=metadata["location"],
            partition_columns=tuple(metadata.get("partition_columns", ())),
            options=metadata.get("storage_properties", {}),
            properties=metadata.get("table_properties", {}),
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions in the catalog. Each is registered once its files are complete."""

        def parse_partition_value(path_segment: str) -> str | None:
            value = unquote(path_segment.partition("=")[2])
            return None if value == _NULL_PARTITION else value

        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        return {
            tuple(map(parse_partition_value, row.partition.split("/")))
            for row in partition_rows
        }

    def siblings(self) -> list[Self]:
        """List all tables in the same schema, recovering any interrupted writes."""
        if not self.spark.catalog.databaseExists(self._namespace):
            return []
        tables_df = self.spark.sql(f"SHOW TABLES IN {self._namespace}").filter(
            "NOT isTemporary"
        )
        names = {
            re.sub("__(next|staged)$", "", row.tableName) for row in tables_df.collect()
        }
        tables = [replace(self, name=name).recover() for name in sorted(names)]
        return [table for table in tables if table.exists()]

    def set_property(self, key: str, value: str) -> Self:
        """Set a table property, which can be read back with ``details``."""
        self.spark.sql(
            f"ALTER TABLE {self} SET TBLPROPERTIES ({quote_identifier(key)} = ?)",
            [value],
        )
        return self

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self}")

    def create(
        self, table_schema: StructType, partition_by: Sequence[str] = ()
    ) -> Self:
        """Create an empty table if it does not exist.

        The table is registered in the catalog before its first file is written, so an interrupted
        write leaves no orphaned directory that would block the rerun.
        """
        self._create_schema()
        columns_ddl = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}"
            for f in table_schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self} ({columns_ddl}) USING {quote_identifier(self.file_format)} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
        )
        return self

    def attach(self, path: str) -> Self:
        """Register existing Parquet data as an external table. Dropping it keeps the files."""
        self._create_schema()
        self.spark.catalog.createTable(str(self), path=path, source="parquet")
        return self

    def recreate(
        self, df: DataFrame, partition_by: Sequence[str] = (), *, arranged: bool = False
    ) -> Self:
        """Drop and recreate the table, replacing its data, schema and partitioning.

        Rows are rebalanced by partition, which merges small partitions' output and splits large
        ones. Set ``arranged`` to skip this if ``df`` is already distributed for writing.
        """
        self.recover()
        return self._write_anew(df, partition_by, arranged)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        *,
        schema_change: Literal["refuse", "merge", "replace"] = "refuse",
        arranged: bool = False,
    ) -> Self:
        """Overwrite all rows. The old data stays readable until the new data is fully written.

        ``schema_change`` controls what happens if the columns of ``df`` differ from the table's:
        ``refuse`` raises ``SchemaChangeError``, ``merge`` keeps the old columns and adds the new
        ones, and ``replace`` takes the schema and partitioning from this call alone.
        """
        self.recover()
        if not self.exists():
            return self._write_anew(df, partition_by or (), arranged)
        if schema_change != "replace":
            reconcile_schema = {"refuse": align_to_schema, "merge": merge_schema}[
                schema_change
            ]
            df = reconcile_schema(df, self.read().schema)
            current_partitioning = self.details().partition_columns
            if partition_by is not None and tuple(partition_by) != current_partitioning:
                raise SchemaChangeError(
                    f"{self} is partitioned by {list(current_partitioning)}"
                )
            if current_partitioning and schema_change == "refuse":
                return self.rewrite_partitions(df, self.partitions(), arranged=arranged)
            partition_by = current_partitioning
        self._successor._write_anew(df, partition_by or (), arranged)
        self.drop()
        self._promote_successor()
        return self

    def append(self, df: DataFrame, *, arranged: bool = False) -> Self:
        """Append rows. Not idempotent; see ``append_load`` for exactly-once appends."""
        self._insert(
            df, () if arranged else self.details().partition_columns, overwrite=False
        )
        return self

    def overwrite_partitions(self, df: DataFrame, *, arranged: bool = False) -> Self:
        """Dynamically overwrite the partitions present in ``df`` and keep the rest.

        Use this only if a rerun can recompute ``df`` without reading this table.
        """
        details = self.details()
        options = {key.lower(): value for key, value in details.options.items()}
        if (
            not details.partition_columns
            or options.get("partitionoverwritemode") != "dynamic"
        ):
            raise ValueError(
                f"{self} must be partitioned, with partitionOverwriteMode 'dynamic'"
            )
        self._insert(df, () if arranged else details.partition_columns, overwrite=True)
        return self

    def overwrite_partition(
        self, df: DataFrame, partition_spec: Mapping[str, str]
    ) -> Self:
        """Overwrite one static partition. Others are not listed, so table growth adds no cost."""
        clause, params = _build_partition_clauses(
            list(partition_spec), [list(partition_spec.values())]
        )
        target = f"{self} {clause}".replace("{", "{{").replace("}", "}}")
        df = align_to_schema(df, self.read().drop(*partition_spec).schema)
        command = f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}"
        df.sparkSession.sql(command, params, rows=df)
        return self

    def drop_partitions(self, partitions: Iterable[Sequence[str | None]]) -> Self:
        """Drop the given partitions from the table."""
        remaining = iter(partitions)
        while batch := list(islice(remaining, _PARTITIONS_PER_COMMAND)):
            clauses, params = _build_partition_clauses(
                self.details().partition_columns, batch
            )
            self.spark.sql(f"ALTER TABLE {self} DROP IF EXISTS {clauses}", params)
        return self

    def rewrite_partitions(
        self, df: DataFrame, partitions: set[Partition], *, arranged: bool = False
    ) -> Self:
        """Replace ``partitions`` with ``df``, which may be read from this same table.

        The data is staged in its final layout and published without a second shuffle. With
        ``arranged``, each staged file becomes exactly one published file.
        """
        staging_table = self._staged._write_anew(
            df, self.details().partition_columns, arranged
        )
        self._mark_staged_ready(partitions - staging_table.partitions(), arranged)
        self._publish_staged()
        return self

    def recover(self) -> Self:
        """Complete or roll back an interrupted write. Call this before a read-modify-write."""
        if self._successor.exists():
            if self.exists():
                self._successor.drop()
            else:
                self._promote_successor()
        if self._staged.exists():
            self._publish_staged()
        return self

    @property
    def _namespace(self) -> str:
        return ".".join(
            quote_identifier(part) for part in (self.catalog, self.schema) if part
        )

    @property
    def _successor(self) -> Self:
        return replace(self, name=f"{self.name}__next")

    @property
    def _staged(self) -> Self:
        return replace(self, name=f"{self.name}__staged")

    def _create_schema(self) -> None:
        command = f"CREATE SCHEMA IF NOT EXISTS {self._namespace}"
        if self.schema_location:
            self.spark.sql(f"{command} LOCATION ?", [self.schema_location])
        else:
            self.spark.sql(command)

    def _write_anew(
        self, df: DataFrame, partition_by: Sequence[str], arranged: bool
    ) -> Self:
        self.drop()
        self.create(df.schema, partition_by)
        self._insert(df, () if arranged else partition_by, overwrite=True)
        return self

    def _insert(
        self, df: DataFrame, rebalance_by: Sequence[str], overwrite: bool
    ) -> None:
        df = align_to_schema(df, self.read().schema)
        if rebalance_by:
            df = df.hint("rebalance", *rebalance_by)
        df.write.insertInto(str(self), overwrite)

    def _promote_successor(self) -> None:
        successor = self._successor
        df = successor.read()
        partition_columns = successor.details().partition_columns
        if any(
            name in partition_columns and dtype == "timestamp_ntz"
            for name, dtype in df.dtypes
        ):
            # A Hive metastore cannot rename a table with a timestamp_ntz partition column.
            self._staged._write_anew(df, partition_columns, arranged=True)
            self._mark_staged_ready(vacated=(), arranged=True)
            self.create(df.schema, partition_columns)._publish_staged()
            successor.drop()
            return
        self.spark.sql(
            f"ALTER TABLE {successor} RENAME TO {replace(self, catalog=None)}"
        )
        if partition_columns:
            # On rename, Spark's built-in catalog loses track of partitions with escaped names.
            self.spark.sql(f"REPAIR TABLE {self} SYNC PARTITIONS")

    def _mark_staged_ready(self, vacated: Iterable[Partition], arranged: bool) -> None:
        manifest = {"vacated": list(vacated), "arranged": arranged}
        self._staged.set_property(_READY_PROPERTY, json.dumps(manifest))

    def _publish_staged(self) -> None:
        manifest = json.loads(
            self._staged.details().properties.get(_READY_PROPERTY, "null")
        )
        if manifest and self.exists():
            target_table = self.for_copying(file_by_file=manifest["arranged"])
            target_table.overwrite_partitions(
                target_table._staged.read(), arranged=True
            )
            self.drop_partitions(manifest["vacated"])
            self.spark.catalog.refreshTable(str(self))
        self._staged.drop()
