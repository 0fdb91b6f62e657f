"""Exactly-once appends.

Each appended load is stored in its own partition, keyed by the load's source and number. Once a
load is complete, its number becomes the source's high-water mark in the table properties. A
redelivered load is detected from the high-water mark alone, so the cost of an append does not
depend on the number of earlier loads. Unlike the log of Spark's streaming file sink, this lets
streams, batch loads, compaction and deletion share one table.
"""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir
from storelake.tables.evolution import SchemaChangeError
from storelake.tables.table import Table

LOAD_COLUMNS = ("load_source", "load_no")

_LATEST_LOAD_PROPERTY_PREFIX = "storelake.latest_load."


@dataclass(frozen=True)
class Load:
    """Identifies one append. A source must deliver its loads in increasing ``number`` order."""

    source: str
    number: int = 0


def create_load_table(table: Table, schema: StructType) -> Table:
    """Create a table with ``schema``, partitioned by the load columns, if it does not exist."""
    load_schema = (
        StructType(list(schema)).add("load_source", "string").add("load_no", "long")
    )
    return table.recover().create(load_schema, LOAD_COLUMNS)


def get_latest_loads(table: Table) -> dict[str, int]:
    """Return the latest completed load number for each source."""
    details = table.details()
    if details.partition_columns != LOAD_COLUMNS:
        raise SchemaChangeError(
            f"{table} was written whole and does not take appended loads"
        )
    properties = details.properties
    return {
        key.removeprefix(_LATEST_LOAD_PROPERTY_PREFIX): int(properties[key])
        for key in properties
        if key.startswith(_LATEST_LOAD_PROPERTY_PREFIX)
    }


def append_load(table: Table, df: DataFrame, load: Load) -> bool:
    """Append ``df`` unless this load is already committed. Return whether the load was new."""
    create_load_table(table, df.schema)
    is_new = load.number > get_latest_loads(table).get(load.source, -1)
    if is_new:
        table.overwrite_partition(
            df, {"load_source": load.source, "load_no": str(load.number)}
        )
        table.set_property(_LATEST_LOAD_PROPERTY_PREFIX + load.source, str(load.number))
    return is_new


def append_backlog(table: Table, df: DataFrame, source: str, load_by: str) -> None:
    """Backfill one load per ``load_by`` value in a single pass. Runs only once per ``source``."""
    if source in get_latest_loads(create_load_table(table, df.schema)):
        return
    load_number = row_number().over(Window.orderBy(load_by)).cast("bigint")
    with ScratchDir(table.spark) as scratch:
        loads_df = df.select(load_by).distinct()
        loads_df = scratch.save(
            loads_df.withColumns({"load_source": lit(source), "load_no": load_number})
        )
        table.overwrite_partitions(join_on(df, loads_df, [load_by]))
        table.set_property(_LATEST_LOAD_PROPERTY_PREFIX + source, str(loads_df.count()))


def in_load_range(after: Mapping[str, int], up_to: Mapping[str, int]) -> Column:
    """Build a partition-pruning predicate for the loads between two sets of high-water marks."""
    source, load_number = map(col, LOAD_COLUMNS)
    predicates = [
        (source == name) & load_number.between(after.get(name, -1) + 1, high_water_mark)
        for name, high_water_mark in up_to.items()
        if high_water_mark != after.get(name)
    ]
    return functools.reduce(operator.or_, predicates, lit(False))


def read_records(table: Table) -> DataFrame:
    """Read a table, dropping the load columns if present."""
    return table.read().drop(*LOAD_COLUMNS)
