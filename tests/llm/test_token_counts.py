"""Tests for token attribution against per-token counts from a reference tokenizer's offsets."""

import random

import pytest
from tokenizers import Tokenizer

from storelake.llm.token_counts import (
    CrossingPolicy,
    SpanTokenizer,
    attribute_to_fields,
    attribute_to_sentences,
    attribute_to_spans,
)
from storelake.llm.vocabularies import BYTE_BPE_RANKS, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df

SECTIONED_DOC_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def tokenizer():
    return SpanTokenizer.load(BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def offsets_in():
    reference_tokenizer = Tokenizer.from_str(
        read_vocabulary("byte_bpe_50k.json").decode()
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


def token_fraction_in_span(token_span, start, end, policy):
    positions = range(*token_span)
    counted_positions = {
        CrossingPolicy.FIRST: positions[:1],
        CrossingPolicy.LAST: positions[-1:],
        CrossingPolicy.MAJORITY: [positions[(len(positions) - 1) // 2]],
        CrossingPolicy.SPLIT: positions,
    }[policy]
    return sum(start <= pos < end for pos in counted_positions) / len(counted_positions)


@pytest.mark.parametrize("crossing", CrossingPolicy)
def test_each_crossing_policy_matches_reference_counts(
    spark, tokenizer, offsets_in, crossing
):
    rng, rows = random.Random(4), []
    texts = [generate_text(1), "Überraschung 日本語 🦩🦩 été. " * 3, "extraordinary"]
    for doc_id, text in enumerate(texts):
        spans = [
            ("s", *sorted(rng.choices(range(len(text) + 1), k=2))) for _ in range(60)
        ]
        rows.append((doc_id, text, spans))
    counts_df = attribute_to_spans(
        create_df(spark, SECTIONED_DOC_SCHEMA, rows), tokenizer, crossing=crossing
    )
    for row in counts_df.collect():
        token_spans = offsets_in(row.text)
        boundaries = {
            boundary
            for section in row.sections
            for boundary in (section.start, section.end)
        }
        assert row.n_tokens == len(token_spans)
        assert row.n_crossing == sum(
            any(a < boundary < b for boundary in boundaries) for a, b in token_spans
        )
        for _, start, end, count in row.sections:
            assert count == pytest.approx(
                sum(
                    token_fraction_in_span(t, start, end, crossing) for t in token_spans
                )
            )


def test_sentences_cover_edge_case_texts_and_account_for_all_tokens(
    spark, tokenizer, offsets_in
):
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(2)]), "sections", "n_tokens"
    )
    for row in attribute_to_sentences(docs, tokenizer).collect():
        assert row.n_tokens == len(offsets_in(row.text))
        assert row.n_tokens == sum(section.tokens for section in row.sections)
        assert "".join(row.text[s.start : s.end] for s in row.sections) == (
            row.text or ""
        )


def test_fields_are_concatenated_before_encoding(spark, tokenizer):
    df = create_df(
        spark,
        "title string, note string, body string",
        [("Hello", None, "world again")],
    )
    row = attribute_to_fields(df, tokenizer, df.columns, separator=" ").first()
    assert (row.n_tokens, row.n_crossing) == (3, 1)
    assert list(map(tuple, row.sections)) == [("title", 0, 5, 1), ("body", 6, 17, 2)]


def test_invalid_sections_are_clipped_or_dropped(spark, tokenizer):
    spans = [None, ("all", None, None), ("beyond", -5, 99), (None, 7, 2)]
    df = create_df(
        spark,
        SECTIONED_DOC_SCHEMA,
        [(0, "one two", spans), (1, None, spans), (2, "one", None)],
    )
    rows = attribute_to_spans(df, tokenizer).orderBy("doc_id").collect()
    assert [[s.tokens for s in row.sections] for row in rows] == [
        [2, 2, 0],
        [0, 0, 0],
        [],
    ]


def test_tokenizes_over_a_million_consecutive_spaces(tokenizer):
    starts, ends = tokenizer.spans("Hello" + " " * 1_100_000 + " world")
    assert len(starts) == 1_100_002 and ends[-1] - starts[-1] == len(" world")
