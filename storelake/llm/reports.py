"""Reports that each apply an operator to a table in a data directory, with one row per document.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from storelake.llm import pieces
from storelake.llm.decontamination import measure_contamination
from storelake.llm.html_text import extract_main_text
from storelake.llm.language import fit_language_model, identify_language
from storelake.llm.mentions import SEED_KINDS
from storelake.llm.personal_data import find_personal_data
from storelake.llm.phrase_index import PositionalIndex
from storelake.llm.quality import TextMetrics, fit_quality_model, score_quality
from storelake.llm.secrets import FIXED_DETECTORS, VERDICTS, scan_secrets
from storelake.llm.sharding import assign_shards
from storelake.llm.simhash import group_near_duplicates
from storelake.llm.token_counts import SpanTokenizer, attribute_to_sentences
from storelake.llm.vocabularies import BYTE_BPE_RANKS, PIECE_MODEL
from storelake.runtime import materialize
from storelake.sources.datasets import read_dataset

N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.load_model(PIECE_MODEL)).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the seed spans."""
    pii_df = find_personal_data(read_dataset(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda span: span["round"] == 0)
    n_discovered = (size("spans") - size(seeds)).cast("long").alias("n_discovered")
    return pii_df.select(
        "doc_id", *_span_summary(seeds, col("spans"), SEED_KINDS), n_discovered
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using its source as owner and its id as repository."""
    docs = read_dataset(spark, data_dir, "documents")
    secrets_df = scan_secrets(docs, owner_col="source", repository_col="doc_id")
    kinds = [detector.kind for detector in FIXED_DETECTORS]
    findings = col("findings")
    fixed_findings = F.filter(findings, lambda finding: finding["kind"].isin(kinds))
    verdict_counts = [
        _count_spans(findings, "verdict", verdict) for verdict in VERDICTS
    ]
    return secrets_df.select(
        "doc_id", *_span_summary(fixed_findings, findings, kinds), *verdict_counts
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and count the tokens in each of its sentences."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return attribute_to_sentences(docs, SpanTokenizer.load(BYTE_BPE_RANKS)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, filter result and quality probability."""
    docs = read_dataset(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_dataset(spark, data_dir, "labels"))
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", *TextMetrics._fields, "base_failed", "kept", "probability"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_dataset(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_dataset(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_dataset(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and length.

    ``size`` is the text length in bytes plus eight for the id. Null text counts as zero bytes.
    """
    text = coalesce("text", lit(""))
    metadata_df = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(materialize(metadata_df), SHARD_DIMENSIONS, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PositionalIndex.build(read_dataset(spark, data_dir, "documents"))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(
        index, read_dataset(spark, data_dir, "benchmark")
    ).select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return size(matching).cast("long").alias(f"n_{value}")


def _span_summary(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all ``spans`` as a string."""

    def serialize(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    counts = [_count_spans(base_spans, "kind", kind) for kind in kinds]
    return [
        *counts,
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
