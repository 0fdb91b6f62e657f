"""Tests for SentencePiece round trips and parity with brute force and the stock Unigram encoder."""

import functools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from storelake.llm import pieces
from storelake.llm.trie import DoubleArrayTrie
from storelake.llm.vocabularies import PIECE_MODEL, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(PIECE_MODEL)


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)),
    st.text("ab\x00éc", max_size=30),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    entries = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.build(entries).find_all(np.frombuffer(data, np.uint8))
    assert {
        pair for starts, values in matches for pair in zip(starts, values, strict=True)
    } == {
        (offset, value)
        for offset in range(len(data))
        for key, value in entries.items()
        if data.startswith(key, offset)
    }


@pytest.mark.parametrize("seed", range(8))
def test_encoder_finds_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    alphabet = "ab " if seed % 2 else "ab"
    multichar_pieces = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(15)
    }
    scores = {
        piece: -rng.uniform(1, 9) for piece in sorted({*"ab ", " a", *multichar_pieces})
    }
    piece_bytes = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in scores
    ]
    scores_by_id = dict(enumerate(scores.values(), 256))
    small_model = pieces.UnigramModel(
        piece_bytes, scores_by_id, range(256), leading_space=False
    )

    @functools.cache
    def compute_best_score(text):
        candidates = [
            s + compute_best_score(text[len(p) :])
            for p, s in scores.items()
            if text.startswith(p)
        ]
        return max(candidates, default=0.0)

    texts = ["".join(rng.choices("aab ", k=rng.randint(0, 40))) for _ in range(60)]
    encoded = small_model.encode(pa.array(texts))
    assert small_model.decode(encoded) == texts
    assert [small_model.encode(pa.array([text]))[0] for text in texts] == list(encoded)
    for text, token_ids in zip(texts, encoded.to_pylist(), strict=True):
        assert math.isclose(
            sum(scores_by_id[token_id] for token_id in token_ids),
            compute_best_score(text),
        )


def test_token_ids_match_stock_unigram_encoder(model, tmp_path):
    proto = ModelProto.FromString(read_vocabulary(PIECE_MODEL))
    for token_id, score in pieces.log_scores(proto).items():
        proto.pieces[token_id].score = score
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())

    texts = [
        *map(generate_text, range(20)),
        "Größe 12 été\n日本語 🦩 ꙮ\ttab",
        "f(x):\r\n x",
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts, num_threads=1)
    assert pieces.load_model(str(path)).encode(pa.array(texts)).to_pylist() == expected
    assert model.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.none() | st.text() | st.text(" a▁\n")))
def test_arbitrary_texts_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))) == texts


def test_edge_case_documents_round_trip_without_shuffle(spark, model):
    docs = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded")
    rows = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == EDGE_CASE_TEXTS
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or ()) for row in rows
    )
    assert [row.token_ids for row in rows[:2]] == [None, []]
    assert not {0, 1, 2} & set(rows[7].token_ids)
    assert "Exchange" not in get_physical_plan(
        pieces.encode(create_df(spark, "text string", [["a"]]), model)
    )


def test_unknown_characters_use_byte_fallback(spark, model):
    encoded_df = pieces.encode(
        documents(spark, ["plain", "🦩", "▁"]), model, verify=False
    )
    assert collect_by_doc_id(encoded_df, "n_byte_tokens") == {0: 0, 1: 4, 2: 3}


def test_decode_skips_control_tokens_and_replaces_invalid_tokens(model):
    token_ids = pa.array([[1, 2], [-1, None, 10**6], [int(model.byte_ids[0xFF])]])
    assert model.decode(token_ids) == ["", "�" * 3, "�"]
