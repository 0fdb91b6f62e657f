"""Tests for the positional index against brute force, and for decontamination against SQL."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from storelake.llm.decontamination import measure_contamination, drop_contaminated
from storelake.llm.phrase_index import PositionalIndex
from storelake.llm.reports import benchmark_overlap
from tests.llm.corpus import documents, generate_text, with_extra_columns, write_folder
from tests.support import assert_rows_equal, create_df, temporary_conf

ITEM_SCHEMA = "item_id string, text string"


def find_reference_spans(words, phrase, slop):
    merged = []
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        lookahead = enumerate(words[start : start + len(phrase) + slop], start + 1)
        ends = [
            next((end for end, word in lookahead if word == term), None)
            for term in phrase
        ]
        if ends[-1] and merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], ends[-1])
        elif ends[-1]:
            merged.append([start, ends[-1]])
    return merged


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 25)) for _ in range(80)
    ]
    phrases = [rng.choices("abcdez", k=rng.randint(1, 5)) for _ in range(60)]
    path = str(tmp_path / "index")
    PositionalIndex.build(
        documents(spark, map(" ".join, texts)), path=path, segment_bytes=200
    )

    queries = documents(spark, map(" ".join, phrases))
    matches_df = PositionalIndex.open(spark, path).search(
        queries, "doc_id", slop=slop, block_bytes=200
    )
    assert_rows_equal(
        matches_df.select("id", "query_id", "start", "end"),
        [
            (doc_id, query_id, *span)
            for doc_id, words in enumerate(texts)
            for query_id, phrase in enumerate(phrases)
            for span in find_reference_spans(words, phrase, slop)
        ],
    )


@pytest.fixture(scope="module")
def leaky_index(spark):
    texts = [f"{generate_text(seed, 18)} the leak" for seed in range(40)]
    return PositionalIndex.build(documents(spark, texts), segment_bytes=600)


def count_shuffled_postings(spark, index):
    """Assert that the leaked phrase matches every document and count the shuffled posting lists."""
    matches_df = index.search(
        create_df(spark, ITEM_SCHEMA, [("q", "the leak")]), "item_id"
    )
    assert_rows_equal(
        matches_df.select("id", "start", "end"),
        [(doc_id, 18, 20) for doc_id in range(40)],
    )
    return (
        spark.read.schema("term binary")
        .parquet(*matches_df.inputFiles())
        .dropna()
        .count()
    )


def test_segments_within_one_partition_are_not_shuffled(spark, leaky_index):
    with temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert count_shuffled_postings(spark, leaky_index) == 0


def test_segment_split_across_partitions_is_shuffled(spark, leaky_index):
    index_df = leaky_index.rows
    is_split_segment = col("segment") == index_df.first().segment
    split_df = index_df.filter(is_split_segment).repartition(3, "term")
    assert (
        count_shuffled_postings(
            spark, PositionalIndex(index_df.filter(~is_split_segment).union(split_df))
        )
        == 2
    )


def test_rows_with_duplicate_ids_are_checked_independently(spark):
    rows = [(1, "a leak"), (1, "a leak"), (1, "clean"), (None, "Leak!"), (None, None)]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "segment", "n_words"
    )
    benchmark_df = with_extra_columns(create_df(spark, ITEM_SCHEMA, [("q", "leak")]))
    assert_rows_equal(
        measure_contamination(PositionalIndex.build(docs), benchmark_df).select(
            "id", "n_hit", "item_ids"
        ),
        [(1, 1, ["q"]), (1, 1, ["q"]), (1, 0, []), (None, 1, ["q"]), (None, 0, [])],
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [(1, "clean"), (None, None)])
    assert drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, [])).count() == len(
        rows
    )


def test_drop_contaminated_cleans_up_temporary_index(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    docs = documents(spark, [generate_text(1), "a leak"])
    clean_df = drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, [("q", "leak")]))
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    assert_rows_equal(clean_df, [(0, generate_text(1))])
