"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and anchor points.

The anchors (Afrati et al., "Fuzzy Joins Using MapReduce", 2012) are the codewords of a Hamming code
with covering radius 1: every fingerprint has one nearest anchor, at most one bit away. Anything
within ``d`` bits of a fingerprint is within ``1 + d`` bits of that anchor. Each fingerprint is
therefore replicated to all anchors in that radius (the probe side, ``visitor``) and joined with the
fingerprints keyed by their nearest anchor (the build side, ``resident``).

The join has no hot keys: fingerprints are deduplicated first, and at most 64 distinct fingerprints
share a nearest anchor.

Most replicas go to empty anchors, and a Bloom filter drops them before the shuffle. The filter
saturates beyond a few hundred million fingerprints. For such a corpus, pass ``meet_in_middle``:
both sides are then replicated and join on an anchor between them, which finds the same pairs with a
twentieth of the replicas and no filter.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    lit,
    shiftleft,
    when,
)

from storelake.llm.batches import document_key, to_valid_utf8, with_mapped_columns
from storelake.llm.hashing import BloomFilter, shingle_hashes
from storelake.operators.components import connected_components
from storelake.runtime import ScratchDir, materialize, unique_name

BITS = 64
COVERING_RADIUS = 1
# A fingerprint fans out to about 33, 683 and 10,600 anchors at distances 1, 2 and 3.
MAX_DISTANCE = 3

# Parity-check masks of the Hamming code: mask k covers the positions whose index has bit k set.
_PARITY_CHECKS = np.array(
    [sum(1 << pos for pos in range(BITS) if pos >> k & 1) for k in range(6)], np.uint64
)
_REPLICAS_PER_STEP = 1 << 19
_REPLICAS_PER_TASK = 1 << 24


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Return a text's signed 64-bit fingerprint: the bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text returns 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = shingle_hashes(words, min(shingle_words, len(words)))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add each text's ``fingerprint`` as a bigint."""
    return with_mapped_columns(
        docs,
        [to_valid_utf8(text_col)],
        "fingerprint long",
        lambda text: (simhash(text, shingle_words),),
    )


class Anchors:
    """Enumerates the anchors (codewords with syndrome 0) within ``radius`` bits of a value."""

    def __init__(self, radius: int):
        flip_masks = np.array(
            [
                sum(1 << pos for pos in positions)
                for n_flipped in range(radius + 1)
                for positions in combinations(range(BITS), n_flipped)
            ],
            np.uint64,
        )
        syndromes = _syndromes(flip_masks)
        self._flips = [flip_masks[syndromes == syndrome] for syndrome in range(BITS)]
        self.per_word = max(map(len, self._flips))

    def around(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the values with one row of anchors per value, nearest anchor first."""
        values = values.view(np.uint64)
        syndromes = _syndromes(values)
        chunk_size = max(_REPLICAS_PER_STEP // self.per_word, 1)
        for syndrome, flip_masks in enumerate(self._flips):
            group = values[syndromes == syndrome]
            for start in range(0, len(group), chunk_size):
                chunk = group[start : start + chunk_size]
                yield chunk.view(np.int64), (chunk[:, None] ^ flip_masks).view(np.int64)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Return each value's syndrome: the bit position to flip to get an anchor, or 0 if it is one."""
    return sum(
        (np.bitwise_count(values & mask) & 1) << k
        for k, mask in enumerate(_PARITY_CHECKS)
    )


def _nearest_anchor(value: Column) -> Column:
    masks = enumerate(_PARITY_CHECKS.view(np.int64).tolist())
    syndrome = sum(
        shiftleft(bit_count(value.bitwiseAND(mask)) % 2, k) for k, mask in masks
    )
    flip_mask = call_function("shiftleft", lit(1).cast("long"), syndrome)
    return when(syndrome == 0, value).otherwise(value.bitwiseXOR(flip_mask))


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, meet_in_middle: bool = False
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair within ``max_distance`` bits once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    probe = col("visitor")
    candidate = col("resident")
    is_similar = bit_count(probe.bitwiseXOR(candidate)) <= max_distance

    if meet_in_middle:
        replicas = _replicate_to_anchors(
            fingerprints, COVERING_RADIUS + math.ceil(max_distance / 2)
        )
        pairs = replicas.join(
            replicas.select("anchor", probe.alias("resident")), "anchor"
        )
        return (
            pairs.filter(is_similar & (probe > candidate))
            .select(probe, candidate)
            .distinct()
        )

    candidates = fingerprints.select(col("fingerprint").alias("resident"))
    candidates = candidates.withColumn("anchor", _nearest_anchor(candidate))
    anchor_filter = BloomFilter.of(candidates.select("anchor"))
    pairs = _replicate_to_anchors(
        fingerprints, COVERING_RADIUS + max_distance, anchor_filter
    ).join(candidates, "anchor")
    is_canonical_pair = ~col("at_home") | (probe > candidate)
    return pairs.filter(is_similar & is_canonical_pair).select(probe, candidate)


def _replicate_to_anchors(
    fingerprints: DataFrame, radius: int, anchor_filter: BloomFilter | None = None
) -> DataFrame:
    """Replicate each fingerprint, as ``visitor``, to every ``anchor`` within ``radius`` bits.

    Given ``anchor_filter``, a Bloom filter of the non-empty anchors, replicas that cannot produce a
    new pair are pruned: those for an empty anchor, and those for an anchor greater than the
    fingerprint's nearest anchor, since such a pair also joins on the smaller one.
    """
    anchors = Anchors(radius)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, nearby_anchors in anchors.around(
                batch["fingerprint"].to_numpy()
            ):
                row_idx, col_idx = np.nonzero(
                    (nearby_anchors <= nearby_anchors[:, :1]) | (anchor_filter is None)
                )
                if anchor_filter:
                    hits = anchor_filter.passing(nearby_anchors[row_idx, col_idx])
                    row_idx, col_idx = row_idx[hits], col_idx[hits]
                arrays = [
                    nearby_anchors[row_idx, col_idx],
                    probes[row_idx],
                    col_idx == 0,
                ]
                yield pa.record_batch(arrays, names=["anchor", "visitor", "at_home"])

    n_tasks = fingerprints.count() * anchors.per_word // _REPLICAS_PER_TASK + 1
    partitioned = fingerprints.select("fingerprint").repartition(n_tasks, "fingerprint")
    return partitioned.mapInArrow(
        replicate, "anchor long, visitor long, at_home boolean"
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    meet_in_middle: bool = False,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints that differ in at most ``max_distance``
    bits. Null and blank texts all have fingerprint 0 and are grouped like any others. Null ids are
    ignored when choosing the smallest id, unless the group has only null ids.
    """
    texts = docs.select(id_col, text_col).toDF("id", "text")
    fingerprints = materialize(
        with_fingerprint(texts, "text", shingle_words).drop("text")
    )
    grouped = fingerprints.join(
        _min_id_per_group(fingerprints, max_distance, meet_in_middle), "fingerprint"
    )
    return grouped.select("id", "fingerprint", "first").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    meet_in_middle: bool = False,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``group_near_duplicates`` group.

    Null ids sort first here. Ties on id are broken by a hash of the text, and an arbitrary row is
    kept among those with the same id and text.
    """
    key = document_key(id_col, text_col)
    keyed = docs.select(key.alias("id"), col(text_col).alias("text"))
    fingerprints = with_fingerprint(keyed, "text", shingle_words).drop("text")
    key_col = unique_name("key")
    keys_to_keep = (
        _min_id_per_group(fingerprints, max_distance, meet_in_middle)
        .select("first")
        .toDF(key_col)
    )
    # Materialized keys are nullable. Match their type so the dedup and the join share one shuffle.
    key = key.cast(keys_to_keep.schema[key_col].dataType)
    deduplicated = docs.withColumn(key_col, key).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep.distinct(), key_col, "semi").drop(key_col)


def _min_id_per_group(
    fingerprints: DataFrame, max_distance: int, meet_in_middle: bool
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the smallest ``id`` in its group as ``first``."""
    with ScratchDir(fingerprints.sparkSession) as scratch:
        vertices = scratch.save(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
        )
        edges = find_similar_pairs(vertices, max_distance, meet_in_middle)
        roots = connected_components(edges).toDF("fingerprint", "root")
        with_root = vertices.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        min_ids = scratch.save(
            with_root.groupBy("root").agg(F.min("id").alias("first"))
        )
        return materialize(
            with_root.join(min_ids, "root").select("fingerprint", "first")
        )
