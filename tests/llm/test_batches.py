"""Tests for the batching and hashing helpers shared by all corpus operators."""

import numpy as np
from pyspark.sql.functions import lit, unhex

from storelake.llm.batches import slice_by_size, to_valid_utf8, with_mapped_columns
from storelake.llm.hashing import BloomFilter, shingle_hashes
from tests.llm.corpus import collect_by_doc_id, documents, with_extra_columns
from tests.support import create_df, get_physical_plan


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    slices = slice_by_size(np.array([4, 4, 4, 50, 0, 0, 10]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 4), (4, 7)]


def test_mapped_columns_overwrite_existing_columns_and_are_computed_once(spark):
    docs = with_extra_columns(documents(spark, ["abc", None, "x" * 3_000_000]), "size")
    result_df = with_mapped_columns(
        docs, [to_valid_utf8("text")], "size long", lambda text: (len(text or ""),)
    )
    assert result_df.columns == docs.columns
    assert collect_by_doc_id(result_df, "size") == {0: 3, 1: 0, 2: 3_000_000}
    assert (
        get_physical_plan(result_df.filter("size > 0")).count(") ArrowEvalPython") == 1
    )


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(unhex(lit("61ff62")).cast("string").alias("text"))
    result_df = with_mapped_columns(
        docs, [to_valid_utf8("text")], "copy string", lambda text: (text,)
    )
    assert result_df.select("copy").first().copy == "a�b"


def test_shingle_hashes_match_spark_xxhash64(spark):
    expected = spark.sql("SELECT xxhash64('a é'), xxhash64('é c')").first()
    hashes = shingle_hashes("a é c".encode().split(), 2)
    assert hashes.view(np.int64).tolist() == list(expected)
    assert len(shingle_hashes([b"a"], 3)) == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    bloom_filter = BloomFilter.of(
        create_df(spark, "key long", zip(keys[:1000].tolist()))
    )
    matched_indices = bloom_filter.passing(keys).tolist()
    assert matched_indices[:1000] == list(range(1000)) and len(matched_indices) < 1010
