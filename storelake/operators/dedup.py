"""Deterministic deduplication, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, xxhash64

from storelake.functions.columns import ColumnOrName
from storelake.operators.joins import prefilter_by_keys
from storelake.runtime import ScratchDir

# Approximate row count at which a hot key is pre-deduplicated before being shuffled to one task.
CROWDED_COPIES = 100_000

_MIN_SAMPLED_DUPLICATES = 50
_MAX_HOT_KEYS = 10_000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order``, treating null keys as equal.

    Spark plans the rank filter as a group limit before the shuffle, so each input task emits at
    most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key, sorting by the non-key columns in schema order with nulls last.

    ``columns`` selects the output columns. Tie-breakers after the last output column cannot affect
    the result, so they are pruned and never read or shuffled.
    """
    output_columns = list(columns or rows.columns)
    tie_breakers = [column for column in rows.columns if column not in keys]
    while tie_breakers and tie_breakers[-1] not in output_columns:
        tie_breakers.pop()
    if not tie_breakers:
        return rows.select(*keys).distinct().select(*output_columns)
    order = [asc_nulls_last(column) for column in tie_breakers]
    return keep_first(rows, keys, order).select(*output_columns)


def deduplicate_sparse(
    rows: DataFrame, keys: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Like ``deduplicate``, but shuffle only the keys and the potential duplicates.

    Efficient when most keys are unique. ``rows`` is scanned three times and should be materialized.
    """
    counts = rows.groupBy(*keys).agg(count("*").alias("_copies"))
    candidates, unique_rows = prefilter_by_keys(
        rows, scratch.save(counts.filter("_copies > 1").select(*keys))
    )
    return unique_rows.union(deduplicate(candidates, keys))


def deduplicate_by_range(rows: DataFrame, keys: Sequence[str], along: str) -> DataFrame:
    """Like ``deduplicate``, but also range-partition and sort by ``along`` in the same shuffle.

    Duplicates must have the same ``along`` value. ``rows`` is sampled first for range boundaries
    and hot keys, so it should be materialized. Sampling affects only partitioning, never which
    duplicate is kept.
    """
    key_hash = xxhash64(*keys)
    sample = rows.select(*keys).sample(
        fraction=min(1.0, _MIN_SAMPLED_DUPLICATES / CROWDED_COPIES), seed=0
    )
    counts = (
        sample.groupBy(key_hash).count().filter(col("count") >= _MIN_SAMPLED_DUPLICATES)
    )
    if hot_key_hashes := [
        row[0] for row in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]:
        is_hot_key = key_hash.isin(hot_key_hashes)
        rows = rows.filter(~is_hot_key).union(
            deduplicate(rows.filter(is_hot_key), keys)
        )
    return deduplicate(rows.repartitionByRange(along, *keys), [along, *keys])
