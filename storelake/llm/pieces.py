"""SentencePiece Unigram encoding (Viterbi search) and decoding (Kudo, 2018).

Encoding is lossless: text is not normalised, repeated whitespace is preserved, and
out-of-vocabulary characters fall back to byte pieces. This includes a literal U+2581, so it never
decodes to a space. Encoding and decoding each take a single pass over the corpus with no shuffle.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from storelake.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    pack_bytes,
    to_valid_utf8,
    unpack_bytes,
    with_batch_columns,
)
from storelake.llm.trie import DoubleArrayTrie
from storelake.llm.vocabularies import read_vocabulary

# SentencePiece's space marker, and its unknown-piece penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
_FALLBACK_PENALTY = 10.0

# Below this many active sublattices, a Viterbi step is faster in pure Python than in NumPy.
_VECTORIZE_THRESHOLD = 16


class UnigramModel:
    """A Unigram tokenizer that finds the best segmentation of a text from per-piece log scores."""

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        leading_space: bool = True,
    ):
        """Build the model from ``surfaces``, the bytes of each piece id with literal spaces.

        Only ids in ``scores`` are matched against text. ``byte_ids`` are the 256 byte fallback ids.
        ``leading_space`` prepends a space so that the first word is tokenized like any other.
        """
        self._prefix = b" " * leading_space
        self._surfaces = pa.array([*surfaces, "�".encode()], pa.large_binary())
        self._lengths = value_lengths(self._surfaces).astype(np.int32)
        self._trie = DoubleArrayTrie.build({surfaces[piece]: piece for piece in scores})
        self._words_stand_alone = all(
            b" " not in surfaces[piece].lstrip(b" ") for piece in scores
        )
        self.byte_ids = np.array(byte_ids, np.int32)

        self._scores = np.zeros(len(surfaces))
        self._scores[list(scores)] = list(scores.values())
        # Apply the fallback penalty once per character, on its leading UTF-8 byte.
        is_leading_byte = np.arange(256) & 0xC0 != 0x80
        self._scores[self.byte_ids[is_leading_byte]] = (
            self._scores.min() - _FALLBACK_PENALTY
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, segmenting each distinct word in the array only once."""
        data, offsets = unpack_bytes(texts)
        if self._prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(self._prefix))
            offsets = offsets + lengths_to_offsets(is_nonempty)

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_bytes(data, word_offsets).dictionary_encode()

        encoded = self._encode_each(words.dictionary).take(words.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(
            text_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text."""
        replacement_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(replacement_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < replacement_id), flat_ids, replacement_id
        )
        data, offsets = unpack_bytes(self._surfaces.take(valid_ids))
        raw_texts = pack_bytes(
            data, offsets[lengths_to_offsets(value_lengths(ids))]
        ).to_pylist()
        return [
            (
                text.removeprefix(self._prefix).decode(errors="replace")
                if is_valid
                else None
            )
            for text, is_valid in zip(
                raw_texts, ids.is_valid().to_pylist(), strict=True
            )
        ]

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_bytes(words)
        starts, pieces = self._best_path(self._lattice(data, offsets))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), pieces
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a row per position: the in-word pieces starting there, then the byte fallback."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        n_matches = np.zeros(len(data), np.int16)
        edges = []
        for starts, pieces in self._trie.find_all(data):
            within_word = starts + self._lengths[pieces] <= word_ends[starts]
            starts = starts[within_word]
            edges.append((starts, n_matches[starts], pieces[within_word]))
            n_matches[starts] += 1
        lattice = np.tile(self.byte_ids[data][:, None], n_matches.max(initial=0) + 1)
        for starts, columns, pieces in edges:
            lattice[starts, columns] = pieces
        return lattice

    def _best_path(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of the pieces on the highest-scoring path.

        Every path passes through the positions that no piece spans. These split the lattice into
        short independent sublattices, and the Viterbi recursion is vectorized across them.
        """
        size = len(lattice)
        max_ends = np.maximum.accumulate(
            np.arange(size) + self._lengths[lattice].max(axis=1)
        )
        boundaries = np.concatenate(
            [[0], np.flatnonzero(max_ends == np.arange(1, size + 1)) + 1]
        )
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[boundaries] = True

        suffix_scores = np.zeros(size + 1)
        best_ids = np.empty(size, np.int32)
        pos = boundaries[1:] - 1
        while len(pos) >= _VECTORIZE_THRESHOLD:
            pieces = lattice[pos]
            path_scores = (
                self._scores[pieces]
                + suffix_scores[pos[:, None] + self._lengths[pieces]]
            )
            best_indices = np.arange(len(pos)), path_scores.argmax(axis=1)
            best_ids[pos] = pieces[best_indices]
            is_interior = ~is_boundary[pos]
            suffix_scores[pos[is_interior]] = path_scores[best_indices][is_interior]
            pos = pos[is_interior] - 1
        for first, last in zip(
            boundaries[np.searchsorted(boundaries, pos, "right") - 1], pos, strict=True
        ):
            self._finish_stretch(
                lattice[first : last + 1], suffix_scores[first:], best_ids[first:]
            )

        on_path = np.zeros(size, bool)
        pos = boundaries[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos + self._lengths[best_ids[pos]]
            pos = pos[~is_boundary[pos]]
        return np.flatnonzero(on_path), best_ids[on_path]

    def _finish_stretch(
        self, rows: np.ndarray, suffix_scores: np.ndarray, best_ids: np.ndarray
    ) -> None:
        """Finish the Viterbi recursion in pure Python for one unusually long sublattice."""
        scores, lengths, suffix_scores = map(
            memoryview, (self._scores, self._lengths, suffix_scores)
        )
        for pos in reversed(range(len(rows))):
            pieces = rows[pos].tolist()
            path_scores = [
                scores[piece] + suffix_scores[pos + lengths[piece]] for piece in pieces
            ]
            best_score = max(path_scores)
            best_ids[pos] = pieces[path_scores.index(best_score)]
            if pos:
                suffix_scores[pos] = best_score


def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model file, which must include byte fallback pieces."""
    model = ModelProto.FromString(read_vocabulary(path))
    piece_types = ModelProto.SentencePiece
    surfaces, byte_to_id = [], {}
    for piece in model.pieces:
        if piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_to_id[byte] = len(surfaces)
            surfaces.append(bytes([byte]))
        else:
            special = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: model.trainer_spec.unk_surface,
            }
            surface = special.get(piece.type, piece.piece.replace(SPACE_MARKER, " "))
            surfaces.append(surface.encode())
    if len(byte_to_id) != 256:
        raise ValueError(f"{path} has no byte pieces to fall back on")
    byte_ids = [byte_to_id[byte] for byte in range(256)]
    leading_space = model.normalizer_spec.add_dummy_prefix
    return UnigramModel(surfaces, log_scores(model), byte_ids, leading_space)


def log_scores(model: ModelProto) -> dict[int, float]:
    """Return the log probability of each normal or user-defined piece, keyed by id.

    Unigram models store these directly. BPE models store only a ranking, which is converted to
    probabilities with Zipf's law: the n-th piece is 1/n times as likely as the first.
    """
    scored_types = (
        ModelProto.SentencePiece.NORMAL,
        ModelProto.SentencePiece.USER_DEFINED,
    )
    scores = {
        i: piece.score
        for i, piece in enumerate(model.pieces)
        if piece.type in scored_types
    }
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    ranked_ids = sorted(scores, key=lambda piece: -scores[piece])
    return dict(zip(ranked_ids, np.log(weights / weights.sum()).tolist(), strict=True))


def encode(
    docs: DataFrame, model: UnigramModel, text_col: str = "text", verify: bool = True
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text, and is null if ``verify``
    is false. Empty text produces no ids. Null text produces null ids and counts of 0.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        ids = model.encode(texts)
        is_byte = np.isin(ids.flatten().to_numpy(), model.byte_ids)
        n_byte_tokens = np.diff(
            lengths_to_offsets(is_byte)[lengths_to_offsets(value_lengths(ids))]
        )
        round_trip = pa.nulls(len(texts))
        if verify:
            round_trip = pc.equal(
                texts, pa.array(model.decode(ids), texts.type)
            ).fill_null(True)
        return ids, value_lengths(ids), n_byte_tokens, round_trip

    schema = (
        "token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    )
    return with_batch_columns(docs, [to_valid_utf8(text_col)], schema, encode_batch)


def decode(df: DataFrame, model: UnigramModel, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text for each list of token ids, or null for a null list.

    Space markers become spaces and control pieces are dropped. Null or unknown ids, and byte pieces
    that form invalid UTF-8, are replaced with U+FFFD.
    """
    return with_batch_columns(
        df, [col(ids_col)], "decoded string", lambda ids: [model.decode(ids)]
    )
