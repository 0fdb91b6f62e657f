"""Null-safe, prefiltered and nearest-timestamp joins."""

import functools
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    last,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from storelake.functions.times import HOUR, time_bucket

# Maximum number of keys to broadcast as 64-bit hashes.
BROADCAST_HASHES = 1_000_000

# Larger key sets are broadcast as a Bloom filter of at most this many 64-bit words.
FILTER_WORDS = 1_000_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names on both sides.

    No broadcast is forced. Null-safe keys also give each side its own shuffle, even directly after
    an aggregation, which adaptive query execution needs in order to split skewed partitions.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match on all columns of ``keys``.

    Only candidates from ``prefilter_by_keys`` reach the exact join. ``keys`` is counted and then
    scanned twice, so it should be materialized.
    """
    candidates, _ = prefilter_by_keys(rows, keys)
    return join_on(candidates, keys, keys.columns, "semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows ``semi_join`` excludes. Materialize both inputs, as each is rescanned."""
    candidates, unmatched = prefilter_by_keys(rows, keys)
    return unmatched.union(join_on(candidates, keys, keys.columns, "anti"))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches for ``keys`` and non-matches.

    Rows with equal keys stay together. The broadcast size is bounded for any number of keys, but
    above roughly 1e8 keys nearly every row becomes a possible match.
    """
    if not set(keys.dtypes) <= set(rows.dtypes):
        # Skip prefiltering because equal values of different types would hash differently.
        return rows, rows.limit(0)
    build_filter = (
        _build_bloom_filter if keys.count() > BROADCAST_HASHES else _build_hash_lookup
    )
    key_filter, may_match = build_filter(keys, xxhash64(*keys.columns))
    key_filter = broadcast(key_filter)
    return rows.join(key_filter, may_match, "semi"), rows.join(
        key_filter, may_match, "anti"
    )


def _build_hash_lookup(keys: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
    """Return a lookup table of key hashes and its join condition."""
    return keys.select(key_hash.alias("_key_hash")), key_hash == col("_key_hash")


def _build_bloom_filter(keys: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter (four bits in one word per key) and its join condition."""

    def bit_mask(offset: int) -> Column:
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    bits = functools.reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(bit_mask, (0, 6, 12, 18))
    )
    word_index = shiftrightunsigned(key_hash, 24) % FILTER_WORDS
    words = keys.groupBy(word_index.alias("_word")).agg(bit_or(bits).alias("_bits"))
    return words, (word_index == col("_word")) & (
        bits.bitwiseOR(col("_bits")) == col("_bits")
    )


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add a ``nearest`` struct to each left row: the closest right row in time with the same key.

    ``right`` must be unique by key and timestamp. Ties resolve to the earlier row. Null keys and
    timestamps never match, and ``nearest`` is null when no row is within ``tolerance``.

    To avoid generating candidate pairs, distinct left timestamps and right rows are sorted together
    within time buckets. Right rows near a bucket boundary are replicated to the adjacent bucket.
    """
    join_keys = [*keys, time_column]
    ts = col(time_column)
    width = max(HOUR, 4 * tolerance)
    payload = struct(*[column for column in right.columns if column not in keys])
    buckets = array(
        time_bucket(ts - tolerance, width), time_bucket(ts + tolerance, width)
    )

    candidates = right.dropna(subset=join_keys).select(
        *join_keys,
        explode(array_distinct(buckets)).alias("_slot"),
        payload.alias("_offer"),
    )
    left_keys = (
        left.select(*join_keys)
        .dropna()
        .distinct()
        .withColumn("_slot", time_bucket(ts, width))
    )

    bucket_window = Window.partitionBy("_slot", *keys)
    last_candidate = last("_offer", ignorenulls=True)
    neighbours = left_keys.unionByName(
        candidates, allowMissingColumns=True
    ).withColumns(
        {
            "_earlier": last_candidate.over(bucket_window.orderBy(ts.asc())),
            "_later": last_candidate.over(bucket_window.orderBy(ts.desc())),
        }
    )
    earlier = col("_earlier")
    later = col("_later")
    later_is_closer = earlier.isNull() | (
        later[time_column] - ts < ts - earlier[time_column]
    )
    matches = (
        neighbours.filter(col("_offer").isNull())
        .select(
            *join_keys, when(later_is_closer, later).otherwise(earlier).alias("nearest")
        )
        .filter(F.abs(col("nearest")[time_column] - ts) <= tolerance)
    )
    return join_on(left, matches.hint("merge"), join_keys, "left")
