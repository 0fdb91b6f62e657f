"""Exact-size stratified sampling that is deterministic regardless of input order."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from storelake.operators.joins import join_on
from storelake.operators.sequences import with_running_totals
from storelake.runtime import materialize

_BUCKET_BITS = 20
_DUPLICATES_PER_BLOCK = 10_000

# The probability that a stratum has too few candidates is below exp(-_FAILURE_EXPONENT).
_FAILURE_EXPONENT = 60


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add ``stratum_rows`` and ``weight``.

    Assigns each row a pseudo-random key and selects the rows with the smallest keys. Only
    candidates within an oversampling threshold are ranked.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    stratum_size = col("stratum_rows")
    sample_size = ceil(stratum_size * Decimal(str(fraction))).cast("bigint")
    stratum_counts = materialize(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    keyed = join_on(_with_random_keys(df, seed), stratum_counts, strata)
    uniform_key = col("_ticket") / 2.0**64 + 0.5
    candidates = materialize(
        keyed.filter(uniform_key <= _oversampling_fraction(sample_size, stratum_size))
    )

    ranked = with_running_totals(
        candidates.withColumn("tickets", lit(1)),
        strata,
        order=struct("_ticket", "_copy", *df.columns),
        slot=shiftright("_ticket", 64 - _BUCKET_BITS),
        columns=["tickets"],
    )
    is_selected = when(
        col("tickets_overall") >= sample_size, col("tickets_before") < sample_size
    )
    sampled = ranked.filter(
        is_selected.otherwise(raise_error("too few tickets; use another seed"))
    )
    return sampled.select(
        *df.columns, stratum_size, (stratum_size / sample_size).alias("weight")
    )


def _oversampling_fraction(sample_size: Column, stratum_size: Column) -> Column:
    """Return the bound in Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013)."""
    fraction = sample_size / stratum_size
    margin = _FAILURE_EXPONENT / stratum_size
    return fraction + margin + sqrt(margin * margin + 2 * margin * fraction)


def _with_random_keys(df: DataFrame, seed: int) -> DataFrame:
    """Hash each row with its duplicate index so that duplicates are sampled independently.

    Heavily duplicated rows are exploded in blocks across multiple tasks to avoid skew.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    one = lit(1).cast("bigint")
    single_block = counts.filter(col("_copies") <= _DUPLICATES_PER_BLOCK).withColumn(
        "_first", one
    )
    multi_block = (
        counts.filter(col("_copies") > _DUPLICATES_PER_BLOCK)
        .withColumn(
            "_first", explode(sequence(one, "_copies", lit(_DUPLICATES_PER_BLOCK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    block_end = least("_copies", col("_first") + _DUPLICATES_PER_BLOCK - 1)
    exploded = single_block.unionByName(multi_block).withColumn(
        "_copy", explode(sequence("_first", block_end))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    null_flags = [isnull(column) for column in df.columns]
    random_key = xxhash64(lit(seed), "_copy", *df.columns, *null_flags)
    return exploded.select(*df.columns, "_copy", random_key.alias("_ticket"))
