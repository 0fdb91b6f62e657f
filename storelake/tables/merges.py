"""Row-level changes to file-based tables. Only the affected partitions are rewritten."""

import functools
import math
import operator
from collections.abc import Collection, Iterator, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    ifnull,
    lit,
    row_number,
    sequence,
)

from storelake.functions.columns import ColumnOrName, as_column
from storelake.operators.joins import join_on, anti_join
from storelake.runtime import ScratchDir, cached
from storelake.tables.table import Partition, Table, get_partitions

# Maximum partitions per rewrite batch, which bounds the size of every partition list.
PARTITIONS_PER_STEP = 1000


def in_values(column: ColumnOrName, values: Collection[str | None]) -> Column:
    """Build a null-safe IN predicate over string ``values`` that allows partition pruning."""
    column = as_column(column)
    in_list = column.isin(sorted(value for value in values if value is not None))
    return in_list | column.isNull() if None in values else in_list & column.isNotNull()


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate for rows in ``partitions``. Convert empty strings to null beforehand."""
    if not partitions:
        return lit(False)
    values_by_column = zip(columns, zip(*partitions, strict=True), strict=True)
    predicates = [in_values(name, set(values)) for name, values in values_by_column]
    if len(columns) > 1:
        # Per-column predicates allow catalog pruning; this one excludes unlisted combinations.
        hex_columns = [
            ifnull(F.hex(col(name).cast("string")), lit("")) for name in columns
        ]
        hex_keys = [
            "/".join((v or "").encode().hex().upper() for v in partition)
            for partition in partitions
        ]
        predicates.append(concat_ws("/", *hex_columns).isin(hex_keys))
    return functools.reduce(operator.and_, predicates)


def read_partitions(table: Table, partitions: Collection[Partition]) -> DataFrame:
    """Read the given partitions without opening files in any other partition."""
    return table.read().filter(
        in_partitions(table.details().partition_columns, partitions)
    )


def collect_distinct_periods(df: DataFrame, column: str) -> set[str | None]:
    """Collect a column's distinct days or months as strings. Low cardinality makes this safe."""
    return {value for (value,) in get_partitions(df, [column])}


def replace_rows(
    table: Table, scope: DataFrame, df: DataFrame, *, stored_scope: bool = False
) -> Table:
    """Delete the rows that match ``scope`` on all of its columns, and insert ``df``.

    The table may be partitioned by one column, which ``scope`` must then include. ``scope`` must
    cover ``df`` for the call to be idempotent. Set ``stored_scope`` if ``scope`` is materialized
    and cheap to reread, which lets the retained rows bypass the join.
    """
    target_df = table.recover().read()
    partition_columns = table.details().partition_columns
    if not partition_columns:
        return table.overwrite(
            join_on(target_df, scope, scope.columns, "anti").unionByName(df)
        )

    affected_partitions = get_partitions(scope, partition_columns) & table.partitions()
    if not affected_partitions:
        return table.overwrite_partitions(df)
    existing_df = read_partitions(table, affected_partitions)
    retained_df = (
        anti_join(existing_df, scope)
        if stored_scope
        else join_on(existing_df, scope, scope.columns, "anti")
    )
    return table.rewrite_partitions(retained_df.unionByName(df), affected_partitions)


def delete_rows(table: Table, scope: DataFrame) -> Table:
    """Delete the rows of a partitioned table that match ``scope`` on all of its columns.

    Partitions left empty are dropped, and partitions with no matches are not rewritten.
    """
    matched_df = join_on(table.recover().read(), scope, scope.columns, "semi")
    for partitions in iter_partition_batches(
        matched_df, table.details().partition_columns
    ):
        retained_df = join_on(
            read_partitions(table, partitions), scope, scope.columns, "anti"
        )
        table.rewrite_partitions(retained_df, partitions)
    return table


def iter_partition_batches(
    df: DataFrame,
    partition_columns: Sequence[str],
    batch_size: int = PARTITIONS_PER_STEP,
) -> Iterator[set[Partition]]:
    """Yield the partition values in ``df`` in batches. The full list is materialized up front."""
    with ScratchDir(df.sparkSession) as scratch:
        batch_expr = ceil(
            row_number().over(Window.orderBy(*partition_columns)) / batch_size
        )
        partitions_df = scratch.save(
            df.select(*partition_columns).distinct().withColumn("_step", batch_expr)
        )
        for batch_number in range(1, math.ceil(partitions_df.count() / batch_size) + 1):
            yield get_partitions(
                partitions_df.filter(col("_step") == batch_number), partition_columns
            )


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> Table:
    """Insert ``df``, replacing rows with the same keys. A key must never change partition."""
    table.recover().create(df.schema, partition_by)
    return replace_rows(table, df.select(*dict.fromkeys([*keys, *partition_by])), df)


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the new count (``copies``) and delta (``gained``)."""
    signed_df = new_df.withColumn("_sign", lit(1)).unionByName(
        old_df.withColumn("_sign", lit(-1))
    )
    counts_df = signed_df.groupBy(*new_df.columns).agg(
        count_if(col("_sign") > 0).alias("copies"), F.sum("_sign").alias("gained")
    )
    return counts_df.filter("gained != 0")


def apply_row_diff(table: Table, diff_df: DataFrame) -> Table:
    """Apply materialized ``differences`` output, rewriting only partitions with deletes."""
    columns = table.read().columns

    def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
        copy_index = explode(sequence(lit(1), count_column))
        return (
            df.filter(col(count_column) > 0)
            .withColumn("_copy", copy_index)
            .select(*columns)
        )

    if not (deletes_df := diff_df.filter("gained < 0")).isEmpty():
        replace_rows(
            table,
            deletes_df.select(*columns),
            replicate_rows(deletes_df, "copies"),
            stored_scope=True,
        )
    return table.append(replicate_rows(diff_df, "gained"))


def overwrite_periods(
    table: Table, column: str, periods: Collection[str | None], df: DataFrame
) -> Table:
    """Overwrite whole days or months with the matching rows of ``df``, read from another table.

    A period with no rows in ``df`` is deleted. If the table is partitioned by ``column``, the files
    of the other periods are not touched.
    """
    if not periods:
        return table
    in_periods = in_values(column, periods)
    if table.recover().details().partition_columns != (column,):
        return table.overwrite(
            table.read().filter(~in_periods).unionByName(df.filter(in_periods))
        )
    updates_df = df.filter(in_periods)
    with nullcontext() if df.is_cached else cached(updates_df):
        empty_partitions = {(value,) for value in periods} - get_partitions(
            updates_df, [column]
        )
        return table.overwrite_partitions(updates_df).drop_partitions(empty_partitions)
