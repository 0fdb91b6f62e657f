"""Detect and redact personal data (PII) by bootstrapping from rule-based matches.

Email addresses, IP addresses, card numbers and international phone numbers are the *seeds*. Their
context words and character shapes are *patterns*. Patterns and the distinct values they occur with
form a bipartite graph over the corpus. Confidence is propagated iteratively, as in Agichtein and
Gravano's Snowball (2000): a pattern is trusted if its values are mostly labelled with the same
kind, and a trusted pattern assigns that kind to its unlabelled values. The new labels feed the next
round and apply to every occurrence of those values.

Only mentions are shuffled, never texts, and values are represented by their digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storelake.llm.batches import (
    SLICE_SIZE,
    slice_by_size,
    document_key,
    value_lengths,
    to_valid_utf8,
    with_mapped_columns,
)
from storelake.llm.hashing import BloomFilter, shingle_hashes
from storelake.llm.mentions import (
    CONTEXT_WORDS,
    SEED_KINDS,
    Span,
    extract_mentions,
    find_seed_spans,
)
from storelake.llm.words import split_words
from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir, materialize, unique_name

_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, start: long, end: long, instance: binary, "
    "patterns: array<struct<side: string, words: string>>>>"
)


@dataclass(frozen=True)
class BootstrapRules:
    """Criteria a pattern must meet to be trusted."""

    min_support: int = 3
    """Minimum number of distinct labelled values of one kind that occur with the pattern."""
    min_confidence: float = 0.7
    """Minimum fraction of the pattern's total evidence that must come from those values."""
    unknown_weight: float = 0.25
    """Weight of an unlabelled value as negative evidence, versus 1 for a value of another kind."""
    min_selectivity: float = 0.1
    """Minimum fraction of the context phrase's occurrences that must be next to an identifier."""


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """Return each row's id and ``spans``, sorted by start and then in ``SEED_KINDS`` order.

    A span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), the ``round`` that
    found it and its ``confidence``. Seeds have round 0 and confidence 1; discovered spans inherit
    the kind of the seeds they derive from. Null and empty texts have no spans. Duplicate rows each
    get their spans but do not increase a pattern's support.
    """
    scanned = materialize(_scan_mentions(docs, id_col, text_col))
    seeds = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: _span(seed["kind"], seed["start"], seed["end"], lit(0), lit(1.0)),
    )
    spans = concat(seeds, coalesce("discovered", array()))
    return scanned.join(
        _discover_spans(scanned, docs, text_col, rules), "key", "left"
    ).select(col("key.id").alias(id_col), _in_order(spans).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder. Other text, nulls and other columns are unchanged.
    """
    key_col, discovered_col, redacted_col = map(
        unique_name, ("key", "discovered", "redacted")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        scanned = scratch.save(_scan_mentions(docs, id_col, text_col))
        discovered = _discover_spans(scanned, docs, text_col, rules).toDF(
            key_col, discovered_col
        )

    # Recompute the seeds for each row so that only the discovered spans need to be joined.
    def redact(
        text: str | None, discovered_spans: list[dict] | None
    ) -> tuple[str | None]:
        spans = [
            Span(span["kind"], span["start"], span["end"])
            for span in discovered_spans or ()
        ]
        return (text and _mask_spans(text, find_seed_spans(text) + spans),)

    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        discovered, key_col, "left"
    )
    inputs = [to_valid_utf8(text_col), col(discovered_col)]
    masked = with_mapped_columns(joined, inputs, f"{redacted_col} string", redact)
    return masked.withColumn(text_col, col(redacted_col)).drop(
        key_col, discovered_col, redacted_col
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def scan(text: str | None) -> tuple[list]:
        return (extract_mentions(text or ""),)

    keyed = docs.select(document_key(id_col, text_col), text_col).toDF("key", "text")
    return with_mapped_columns(
        keyed, [to_valid_utf8("text")], _MENTIONS_SCHEMA, scan
    ).drop("text")


def _discover_spans(
    scanned: DataFrame, docs: DataFrame, text_col: str, rules: BootstrapRules
) -> DataFrame:
    """Return the ``key`` and ``discovered`` (non-seed) spans of each document that has any."""
    mentions = scanned.select("key", inline("mentions"))
    with ScratchDir(docs.sparkSession) as scratch:
        edges = scratch.save(
            _build_pattern_graph(
                mentions, docs.select(to_valid_utf8(text_col)), rules, scratch
            )
        )
        learned = _bootstrap(edges, rules, scratch)
        spans = (
            mentions.filter(col("kind").isNull()).drop("kind").join(learned, "instance")
        )
        span = _span(*map(col, ("kind", "start", "end", "round", "confidence")))
        return materialize(
            spans.groupBy("key").agg(collect_set(span).alias("discovered"))
        )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, rules: BootstrapRules, scratch: ScratchDir
) -> DataFrame:
    """Return the distinct (``pattern``, ``instance``, ``seed_kind``) edges of candidate patterns.

    A candidate has more than ``min_support`` values, at least one of them unlabelled. Context
    patterns must also meet ``min_selectivity``, which filters out common phrases.
    """
    edges = scratch.save(
        mentions.select(explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance")
        .agg(F.min("kind").alias("seed_kind"), F.count("*").alias("n_mentions"))
    )
    candidates = scratch.save(
        edges.groupBy("pattern")
        .agg(
            F.count("*").alias("n_values"),
            F.count("seed_kind").alias("n_seeds"),
            F.sum("n_mentions").alias("n_mentions"),
        )
        .filter(col("n_values") > greatest("n_seeds", lit(rules.min_support)))
        .withColumn("phrase", _phrase_hash(col("pattern.words")))
    )
    is_shape = col("pattern.side") == "shape"
    phrase_counts = _count_phrases(texts, candidates.filter(~is_shape).select("phrase"))
    selective_patterns = candidates.join(phrase_counts, "phrase", "left").filter(
        is_shape | (col("n_mentions") >= rules.min_selectivity * col("n_places"))
    )
    return edges.join(selective_patterns, "pattern", "semi").drop("n_mentions")


def _phrase_hash(words: Column) -> Column:
    """Hash a space-separated phrase word by word, matching the output of ``_phrase_hashes``."""
    return aggregate(
        split(words, " "),
        lit(0).cast("long"),
        lambda acc, word: shiftleft(acc, 1).bitwiseXOR(xxhash64(word)),
    )


def _phrase_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashes of all phrases of 1 to ``CONTEXT_WORDS`` words, one array per length."""
    words, offsets = split_words(texts)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = shingle_hashes(vocabulary, 1)[words.indices.to_numpy()]
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    for position in range(CONTEXT_WORDS):
        hashes = (hashes[:-1] << 1) ^ word_hashes[position:]
        yield hashes[words_remaining[: len(hashes)] > position].view(np.int64)


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count occurrences of each hashed ``phrase``. May include Bloom filter false positives."""
    bloom_filter = BloomFilter.of(phrases)

    def count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (column,) in (batch.columns for batch in batches):
            for row_slice in slice_by_size(value_lengths(column), SLICE_SIZE):
                hashes = np.concatenate(list(_phrase_hashes(column[row_slice])))
                hash_counts = np.unique(
                    hashes[bloom_filter.passing(hashes)], return_counts=True
                )
                yield pa.record_batch(list(hash_counts), names=["phrase", "n_places"])

    partial_counts = texts.mapInArrow(count_batch, "phrase long, n_places long")
    return partial_counts.groupBy("phrase").agg(F.sum("n_places").alias("n_places"))


def _bootstrap(
    edges: DataFrame, rules: BootstrapRules, scratch: ScratchDir
) -> DataFrame:
    """Return the ``kind``, ``confidence`` and ``round`` of each ``instance`` labelled by a pattern.

    Iterates until a round labels no new instances. Confidence decays with each hop from the seeds,
    so this converges quickly.
    """
    learned = edges.limit(0).select(
        "instance",
        col("seed_kind").alias("kind"),
        lit(0.0).alias("confidence"),
        lit(0).alias("round"),
    )
    for round_num in count(1):
        labelled = edges.join(learned, "instance", "left").select(
            "pattern",
            "instance",
            coalesce("seed_kind", "kind").alias("kind"),
            coalesce("confidence", lit(1.0)).alias("confidence"),
        )
        unlabelled = labelled.filter(col("kind").isNull()).select("pattern", "instance")
        new_labels = scratch.save(
            join_on(unlabelled, _select_trusted_patterns(labelled, rules), ["pattern"])
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select(
                "instance",
                "best.kind",
                "best.confidence",
                lit(round_num).alias("round"),
            )
        )
        if new_labels.isEmpty():
            break
        learned = learned.union(new_labels)
    return learned


def _select_trusted_patterns(labelled: DataFrame, rules: BootstrapRules) -> DataFrame:
    """Return each trusted ``pattern`` with its dominant ``kind`` and that kind's ``confidence``."""
    has_label = col("kind").isNotNull()
    # Sum the weights as decimals so that the total does not depend on row order.
    weight = when(has_label, col("confidence")).otherwise(rules.unknown_weight)
    by_kind = labelled.groupBy("pattern", "kind").agg(
        F.sum(weight.cast("decimal(10,6)")).alias("evidence"),
        F.count("*").alias("support"),
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(when(has_label, struct("evidence", "support", "kind"))).alias("leader"),
        F.sum("evidence").alias("all_evidence"),
    )
    # Smooth with one negative pseudocount so that low-support patterns are not overconfident.
    confidence = col("leader.evidence").cast("double") / (col("all_evidence") + 1)
    return scored.filter(
        (col("leader.support") >= rules.min_support)
        & (confidence >= rules.min_confidence)
    ).select("pattern", "leader.kind", confidence.alias("confidence"))


def _span(
    kind: Column, start: Column, end: Column, round_num: Column, confidence: Column
) -> Column:
    return struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        round_num.alias("round"),
        confidence.alias("confidence"),
    )


def _in_order(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(SEED_KINDS)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]
