"""Shard rows along a Hilbert curve over several metadata columns.

Each column is quantised into roughly equal-frequency cells, the rows are sorted by Hilbert index,
and the sorted rows are split into contiguous ranges. The curve preserves locality, so every shard
covers a narrow range of every column and a filter on any of them can skip most shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from storelake.operators.sequences import with_running_totals
from storelake.runtime import ScratchDir, materialize, run_concurrently, unique_name

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one array of ``bits``-bit cells per dimension.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the index in Gray code.
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index


@dataclass(frozen=True)
class _Grid:
    """The non-empty cells of one dimension and their lower bounds. Nulls map to cell 0."""

    lowest: np.ndarray
    cells: np.ndarray

    def cells_of(self, values: pa.Array) -> np.ndarray:
        encoded = values.dictionary_encode()
        distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
        cells = self.cells[np.searchsorted(self.lowest, distinct_values, "right") - 1]
        return pa.array(cells).take(encoded.indices).fill_null(0).to_numpy()


def _fit_grid(rows: DataFrame, dimension: str, bits: int) -> _Grid:
    """Fit a quantile grid that assigns each value to a cell by its exact midrank among all rows."""
    counts = rows.groupBy(col(dimension).alias("value")).agg(count("*").alias("rows"))
    with ScratchDir(rows.sparkSession) as scratch:
        partitioned = scratch.save(
            counts.repartitionByRange("value").withColumn("range", spark_partition_id())
        )
        ranked = with_running_totals(partitioned, [], "value", col("range"), ["rows"])
        quantile = (col("rows_before") + col("rows") / 2) / col("rows_overall")
        cells = (
            ranked.filter(col("value").isNotNull())
            .groupBy(floor(quantile * (1 << bits)).alias("cell"))
            .agg(F.min("value").alias("lowest"))
            .toArrow()
            .sort_by("cell")
        )
    return _Grid(cells["lowest"].to_numpy(), cells["cell"].to_numpy())


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    id_col: str = "doc_id",
    bits: int = 10,
) -> DataFrame:
    """Add ``curve_index``, a 0-based ``shard`` and ``slot``, the 0-based row number in the shard.

    Shard sizes differ by at most one row. Nulls sort first in each dimension. Rows within a cell
    are ordered by id, so even a heavily skewed cell is spread across tasks and shards. Rows with
    the same cell and id get adjacent slots in arbitrary order.
    """
    if n_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, 1 to 16 bits a dimension and 63 bits at most in all"
        )
    fit_jobs = [partial(_fit_grid, rows, dimension, bits) for dimension in dimensions]
    grids = run_concurrently(rows.sparkSession, *fit_jobs)

    def curve_index(*columns: pa.Array) -> pa.Array:
        cells = [
            grid.cells_of(column) for grid, column in zip(grids, columns, strict=True)
        ]
        return pa.array(hilbert_index(cells, bits))

    indexed = rows.withColumn(
        "curve_index", arrow_udf(curve_index, "long")(*dimensions)
    )
    position_col = unique_name("position")
    ordered, n_rows = _with_row_numbers(indexed, ["curve_index", id_col], position_col)

    position = col(position_col)
    shard = _integer_divide(position * n_shards, max(n_rows, 1))
    shard_start = _integer_divide(shard * n_rows + (n_shards - 1), n_shards)
    shard_columns = {"shard": shard.cast("int"), "slot": position - shard_start}
    return ordered.withColumns(shard_columns).drop(position_col)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min_`` and ``max_`` for shard pruning."""
    min_max_aggs = [
        agg_func(dimension).alias(f"{prefix}_{dimension}")
        for dimension in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_aggs)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Rows are pre-clustered, so no shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 0-based global row numbers and count the rows. Broadcasts only partition offsets."""
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize because the range boundaries are sampled and would change on recomputation.
    materialized = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_col = unique_name("range")
    offset_col = unique_name("offset")
    with_partition = materialized.withColumn(
        partition_col, shiftright(output_col, _ROW_BITS)
    )

    rows_before = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    offsets = (
        with_partition.groupBy(partition_col)
        .count()
        .select(partition_col, rows_before.alias(offset_col))
    )
    position = col(offset_col) + col(output_col) % (1 << _ROW_BITS)
    numbered = with_partition.join(broadcast(offsets), partition_col).withColumn(
        output_col, position
    )
    return numbered.drop(partition_col, offset_col), materialized.count()


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
