"""Write partitioned or clustered copies of a table, and profile its file layout."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    to_json,
)

from storelake.functions.columns import zero_if_null, safe_divide
from storelake.operators.conform import column_types
from storelake.operators.joins import join_on
from storelake.operators.sequences import with_running_totals
from storelake.operators.zorder import with_quantile_buckets, zorder
from storelake.runtime import materialize
from storelake.tables.table import OPEN_FILES_PER_TASK, Table

ROWS_PER_FILE = 4_000_000

_MIN_ROWS_PER_TASK = 100_000


class LayoutError(RuntimeError):
    """Raised when a table's partition columns differ from the expected ones."""


def check_partitioning(table: Table, expected: Sequence[str]) -> Table:
    """Raise ``LayoutError`` unless the catalog shows exactly these partition columns."""
    actual = table.details().partition_columns
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise LayoutError(
            f"{table} is partitioned by {list(actual)}, not by {list(expected)}"
        )
    return table


def repartition_with_salt(
    rows: DataFrame, partition_by: Sequence[str], n_salts: int = 8
) -> DataFrame:
    """Salt and rebalance rows so that a table with few partitions gets several writers for each.

    A small partition gets at most ``n_salts`` files. Adaptive execution splits large ones further.
    """
    salted_df = rows.withColumn("_lane", spark_partition_id() % n_salts)
    return salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")


def coalesce_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Coalesce materialized rows to write a table with few partitions without a shuffle.

    Every task writes a file to each partition it has rows for, so the number of scan tasks is
    reduced based on the row count. Falls back to ``repartition_with_salt`` for many partitions.
    """
    counts_df = rows.groupBy(*partition_by).count()
    n_partitions, n_rows = counts_df.agg(
        count("*"), zero_if_null(F.sum("count"))
    ).first()
    if n_partitions >= OPEN_FILES_PER_TASK:
        return repartition_with_salt(rows, partition_by)
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return rows.coalesce(max(math.ceil(n_rows / ROWS_PER_FILE), parallelism, 1))


def write_partitioned(
    table: Table,
    rows: DataFrame,
    partition_by: Sequence[str],
    repartition_fn: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = repartition_with_salt,
) -> Table:
    """Overwrite a table's data, schema and partitioning, then validate the partition columns."""
    repartitioned_df = repartition_fn(rows, partition_by)
    table.overwrite(
        repartitioned_df, partition_by, schema_change="replace", arranged=True
    )
    return check_partitioning(table, partition_by)


def cluster_by_zorder(
    rows: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Z-order rows by ``cluster_by`` within each table partition.

    Partitioning and clustering share one shuffle. ``rows`` are also counted and sampled, so they
    should come from a materialized table.
    """
    # Empty strings are written to the null partition, so they must sort together with nulls.
    string_columns = [
        name for name in partition_by if column_types(rows)[name.lower()] == "string"
    ]
    rows = rows.withColumns({name: nullif(name, lit("")) for name in string_columns})
    n_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_rows / rows_per_file), parallelism if partition_by else 1)
    return zorder(rows, cluster_by, n_rows, n_tasks, within=partition_by)


def write_clustered(
    table: Table,
    rows: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Like ``write_partitioned``, but cluster the rows with ``cluster_by_zorder``."""
    clustered_df = cluster_by_zorder(rows, partition_by, cluster_by, rows_per_file)
    table.overwrite(clustered_df, partition_by, schema_change="replace", arranged=True)
    return check_partitioning(table, partition_by)


def list_data_files(table: Table, *extra_aggs: Column) -> DataFrame:
    """List each non-empty file with its partition, ``file_path``, ``file_size`` and ``row_count``.

    Data columns are read only if ``extra_aggs``, additional per-file aggregates, reference them.
    """
    partition_columns = table.details().partition_columns
    grouped_by_file = table.read().groupBy(
        *partition_columns, "_metadata.file_path", "_metadata.file_size"
    )
    return grouped_by_file.agg(count("*").alias("row_count"), *extra_aggs)


def profile_layout(table: Table) -> DataFrame:
    """Return row, file and byte counts per non-empty partition, to detect skew and small files.

    ``partition_value`` is the partition's exact string value, or a JSON array of values if there
    are multiple partition columns.
    """
    details = table.details()
    values = [col(name).cast("string") for name in details.partition_columns]
    if len(values) > 1:
        partition_value = to_json(array(*values))
    else:
        partition_value = values[0] if values else lit(None).cast("string")
    return (
        list_data_files(table)
        .groupBy(
            lit(",".join(details.partition_columns)).alias("partition_columns"),
            partition_value.alias("partition_value"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            lit(details.file_format).alias("file_format"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("size_bytes"),
        )
    )


def profile_skipping(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return each file's min/max for ``columns`` and its skip probability under equality filters.

    ``<column>_skip_chance`` is the fraction of the column's distinct values outside the file's
    min/max range. ``joint_skip_chance`` is the same for a filter on all the columns at once. Counts
    are derived from value ranks, which avoids comparing every file with every value.
    """
    files_df = list_data_files(
        table,
        *[F.min(name).alias(f"min_{name}") for name in columns],
        *[F.max(name).alias(f"max_{name}") for name in columns],
    )
    joint_scan_prob = lit(1.0)
    for name in columns:
        distinct_df = materialize(table.read().select(name).dropna().distinct())
        bucketed_df = with_quantile_buckets(distinct_df, [name], distinct_df.count())
        values_df = bucketed_df.withColumn("values", lit(1))
        ranked_df = with_running_totals(
            values_df, [], name, col(f"{name}_slot"), ["values"]
        )
        n_below = col("values_before")
        n_total = col("values_overall")
        for bound, n_outside in (("min", n_below), ("max", n_total - n_below - 1)):
            fractions_df = ranked_df.select(
                col(name).alias(f"{bound}_{name}"),
                safe_divide(n_outside, n_total).alias(f"_beyond_{bound}"),
            )
            files_df = join_on(files_df, fractions_df, [f"{bound}_{name}"], "left")
        scan_prob = zero_if_null(1 - col("_beyond_min") - col("_beyond_max"))
        files_df = files_df.withColumn(f"{name}_skip_chance", 1 - scan_prob).drop(
            "_beyond_min", "_beyond_max"
        )
        joint_scan_prob *= 1 - col(f"{name}_skip_chance")
    return files_df.withColumn("joint_skip_chance", 1 - joint_scan_prob)
