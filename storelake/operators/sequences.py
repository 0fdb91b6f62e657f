"""Ordered window computations for skewed keys that are too large for one task.

A window partitioned by store or device sends all rows of a hot key to a single task. These
operators partition by key *and* bucket instead. The bucket, given by ``slot``, is any expression
that is non-decreasing in the sort order, such as a timestamp truncated to the hour. Only one or two
rows per bucket are then shuffled together to propagate results across bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, max_by, struct, when

from storelake.functions.columns import ColumnOrName, indicator, zero_if_null


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return the bucket for interior rows and null for boundary rows, which share one partition."""
    return when(~is_boundary, col("_slot"))


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slot: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``columns`` per key.

    ``order`` must be unique within a key. Each struct is null when there is no such adjacent row.
    """
    payload = struct(*columns)
    bucket_window = Window.partitionBy("_slot", *keys).orderBy(order)
    bucketed = rows.withColumn("_slot", slot).withColumns(
        {
            "previous": lag(payload).over(bucket_window),
            "following": lead(payload).over(bucket_window),
        }
    )
    is_boundary = col("previous").isNull() | col("following").isNull()
    boundary_window = Window.partitionBy("_lane", *keys).orderBy(order)
    return (
        bucketed.withColumn("_lane", _boundary_partition_key(is_boundary))
        .withColumns(
            {
                "previous": coalesce("previous", lag(payload).over(boundary_window)),
                "following": coalesce("following", lead(payload).over(boundary_window)),
            }
        )
        .drop("_slot", "_lane")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    slot: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall`` for each of ``columns``.

    The first is the sum over the key's rows that are strictly earlier in ``order``, so tied rows
    get the same value; the second is the total for the key. Empty sums are 0.
    """
    # A struct of keys and bucket makes the join null-safe while reusing the window's shuffle.
    bucketed = rows.withColumn("_cell", struct(*keys, slot.alias("_slot")))

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    prior_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = (
        bucketed.groupBy("_cell")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select("*", "_cell.*")
        .select(
            "_cell",
            *[
                zero_if_null(F.sum(name).over(prior_buckets)).alias(f"{name}_before")
                for name in columns
            ],
            *[
                zero_if_null(F.sum(name).over(all_buckets)).alias(f"{name}_overall")
                for name in columns
            ],
        )
    )

    running_window = Window.partitionBy("_cell").orderBy(order)
    ties = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    local_sums = {
        f"_{name}_in_slot": zero_if_null(F.sum(name).over(running_window))
        - zero_if_null(F.sum(name).over(ties))
        for name in columns
    }
    running_totals = {
        f"{name}_before": col(f"{name}_before") + col(f"_{name}_in_slot")
        for name in columns
    }
    joined = bucketed.withColumns(local_sums).join(
        bucket_totals.hint("merge"), "_cell", "left"
    )
    return joined.withColumns(running_totals).drop("_cell", *local_sums)


def collapse_runs(
    rows: DataFrame, keys: Sequence[str], order: str, slot: Column, value_column: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_column`` into one row per run.

    ``order`` must be unique within a key and ``value_column`` must be non-null. Returns the keys,
    ``value_column``, ``run_start``, ``run_end`` (the start of the next run, null for the last) and
    ``run_length``.
    """
    bucket_window = Window.partitionBy("_slot", *keys).orderBy(order)
    change_flag = indicator(
        ~lag(value_column).over(bucket_window).eqNullSafe(col(value_column))
    )
    partial_runs = (
        rows.withColumn("_slot", slot)
        .withColumn("_piece", F.sum(change_flag).over(bucket_window))
        .groupBy(*keys, "_slot", "_piece", value_column)
        .agg(F.min(order).alias(order), count("*").alias("run_length"))
        .withColumn("run_end", lead(order).over(bucket_window))
    )

    is_bucket_start = col("_piece") == 1
    boundary_window = Window.partitionBy("_lane", *keys).orderBy(order)
    continues_run = is_bucket_start & lag(value_column).over(
        boundary_window
    ).eqNullSafe(col(value_column))
    return (
        partial_runs.withColumn(
            "_lane", _boundary_partition_key(is_bucket_start | col("run_end").isNull())
        )
        .withColumn("run_end", coalesce("run_end", lead(order).over(boundary_window)))
        .withColumn("_run", F.sum(indicator(~continues_run)).over(boundary_window))
        .groupBy(*keys, "_lane", "_run", value_column)
        .agg(
            F.min(order).alias("run_start"),
            max_by("run_end", order).alias("run_end"),
            F.sum("run_length").alias("run_length"),
        )
        .drop("_lane", "_run")
    )
