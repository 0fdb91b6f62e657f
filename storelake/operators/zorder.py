"""Z-ordering: cluster rows with similar values across multiple columns into the same files."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    to_json,
    transform,
    when,
    xxhash64,
)

from storelake.operators.conform import select_without_pushdown

BITS_PER_COLUMN = 10

_SAMPLE_ROWS = 20_000

# Hash bits do not compress, so truncate the salt to limit shuffle size.
_SPREAD_MASK = 0xFFFF


def with_quantile_buckets(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``<column>_slot``, an order-preserving bucket ID of ``BITS_PER_COLUMN`` bits, per column.

    Boundaries are the quantiles of a fixed-size sample, so every column spans the same range
    regardless of type, skew or cardinality, and none dominates the curve. Nulls go to bucket 0.
    ``n_rows`` sets the sampling fraction. Sampling only determines boundaries; all rows are bucketed.
    """
    boundaries = _compute_quantile_boundaries(df, columns, n_rows)

    def advance_bucket(name: str, stride: int) -> Column:
        bucket = col(f"{name}_slot")
        return when(
            boundaries[name][bucket + (stride - 1)] < col(name), bucket + stride
        ).otherwise(bucket)

    # Binary search with one projection per step, which supports whole-stage codegen unlike a fold.
    df = df.withColumns({f"{name}_slot": lit(0) for name in columns})
    for bit in reversed(range(BITS_PER_COLUMN)):
        df = df.withColumns(
            {f"{name}_slot": advance_bucket(name, 2**bit) for name in columns}
        )
    # Block predicate pushdown, which would triple the size of the filter expression at each step.
    return select_without_pushdown(df, *df.columns)


def _compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, Column]:
    """Return a constant array of bucket boundaries for each column."""
    n_buckets = 2**BITS_PER_COLUMN

    def get_quantiles(array_column: str) -> Column:
        return transform(
            sequence(lit(1), lit(n_buckets - 1)),
            lambda i: get(
                array_column, (i * size(array_column) / n_buckets).cast("int")
            ),
        )

    fraction = min(1.0, _SAMPLE_ROWS / max(n_rows, 1))
    sample = df.select(*columns).sample(fraction=fraction, seed=0)
    sorted_values = sample.agg(
        *[sort_array(collect_list(name)).alias(name) for name in columns]
    )
    quantiles_json = sorted_values.select(
        *[to_json(get_quantiles(name)) for name in columns]
    ).first()
    return {
        name: from_json(lit(json_str), data_type)
        for (name, data_type), json_str in zip(
            sorted_values.dtypes, quantiles_json, strict=True
        )
    }


def interleave_bits(buckets: Sequence[Column]) -> Column:
    """Compute the Z-order value. At each bit position, the first bucket is the most significant."""
    if len(buckets) * BITS_PER_COLUMN > 63:
        raise ValueError(
            f"at most {63 // BITS_PER_COLUMN} columns can be clustered together"
        )
    bits = [
        shiftleft(
            bucket.cast("bigint").bitwiseAND(1 << bit),
            bit * (len(buckets) - 1) + offset,
        )
        for offset, bucket in enumerate(reversed(buckets))
        for bit in range(BITS_PER_COLUMN)
    ]
    return functools.reduce(operator.add, bits)


def zorder(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    n_partitions: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Range-partition rows evenly into ``n_partitions``, sorted by ``within`` and then by Z-order.

    Ties are broken by the column values and then by a salt hashed from the row and its input
    partition ID, so a skewed Z-order value is split across partitions even if its rows are identical.
    """
    keyed = with_quantile_buckets(df, columns, n_rows).select(
        *df.columns,
        interleave_bits([col(f"{name}_slot") for name in columns]).alias("_z"),
        xxhash64(spark_partition_id(), *df.columns)
        .bitwiseAND(_SPREAD_MASK)
        .alias("_spread"),
    )
    order = [*within, "_z", *columns]
    clustered = keyed.repartitionByRange(
        n_partitions, *order, "_spread"
    ).sortWithinPartitions(*order)
    return clustered.drop("_z", "_spread")
