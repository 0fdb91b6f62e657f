"""Count tokens per field or section from a single encoding of the whole document.

Encoding each part separately would miscount, because tokens merge across boundaries. Instead, each
document is encoded once and the character spans of its tokens are interval-joined with the spans of
its sections. Both sides come from the same row and the tokens are sorted, so the join is a binary
search within the task and needs no shuffle.

Every operator adds the same columns:

- ``n_tokens``: the token count of the whole text; 0 if it is null or empty.
- ``n_crossing``: the number of tokens that cross a section boundary.
- ``sections``: each section's ``name``, ``start`` and ``end`` (code points, end exclusive) and the
  ``tokens`` attributed to it. If the sections cover the text without gaps or overlaps, these sum to
  ``n_tokens``.
"""

import base64
import re
from collections.abc import Sequence
from enum import StrEnum
from itertools import chain, pairwise
from typing import Self

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storelake.llm.batches import lengths_to_offsets, to_valid_utf8, with_mapped_columns
from storelake.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SENTENCE_END = r"[.!?]\s+|\n\s*"

_SPAN_FIELDS = "name: string, start: long, end: long"
_SCHEMA = f"n_tokens long, n_crossing long, sections array<struct<{_SPAN_FIELDS}, tokens: double>>"

Section = tuple[str | None, int, int]


class CrossingPolicy(StrEnum):
    """How to attribute a token that crosses a section boundary."""

    FIRST = "first"
    """Attribute it to the section containing its first character."""
    LAST = "last"
    """Attribute it to the section containing its last character."""
    MAJORITY = "majority"
    """Attribute it to the section containing its middle character; ties go to the earlier one."""
    SPLIT = "split"
    """Split it across sections in proportion to the characters in each."""


class SpanTokenizer:
    """A byte-level BPE tokenizer that returns the character span of each token."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split_pattern = split_pattern
        self._encoding = self._splitting_by(split_pattern)
        self._n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))

    @classmethod
    def load(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, read_vocabulary(path).splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets, widened to whole characters."""
        byte_offsets = lengths_to_offsets(self._n_bytes[self._encode(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        byte_to_char = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
        )
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1] + 1

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's splitter fails on a million consecutive spaces; the regex module does not.
            encode_part = self._splitting_by("(?s).+").encode_ordinary
            parts = regex.findall(self._split_pattern, text)
            return np.fromiter(chain.from_iterable(map(encode_part, parts)), np.int64)

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def attribute_to_spans(
    docs: DataFrame,
    tokenizer: SpanTokenizer,
    spans_col: str = "sections",
    text_col: str = "text",
    crossing: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Count tokens per section, given an array of (name, start, end) for each document.

    Sections may nest, overlap and leave gaps; each is counted independently. Offsets are clamped to
    the text, a null start or end defaults to that end of the text, and null sections are skipped.
    """

    def count_tokens(text: str | None, spans: list[dict | None] | None) -> tuple:
        text_length, sections = len(text or ""), []
        for span in filter(None, spans or ()):
            start = min(max(span["start"] or 0, 0), text_length)
            end = (
                text_length
                if span["end"] is None
                else min(max(span["end"], start), text_length)
            )
            sections.append((span["name"], start, end))
        return _attribute_tokens(tokenizer, text or "", sections, crossing)

    spans = col(spans_col).cast(f"array<struct<{_SPAN_FIELDS}>>")
    return with_mapped_columns(
        docs, [to_valid_utf8(text_col), spans], _SCHEMA, count_tokens
    )


def attribute_to_sentences(
    docs: DataFrame,
    tokenizer: SpanTokenizer,
    text_col: str = "text",
    boundary: str = SENTENCE_END,
    crossing: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Count tokens per section, splitting after each ``boundary`` match. Names are 0, 1, 2, etc."""
    boundary_regex = re.compile(boundary)

    def count_tokens(text: str | None) -> tuple:
        text = text or ""
        offsets = dict.fromkeys(
            [0, *[match.end() for match in boundary_regex.finditer(text)], len(text)]
        )
        sections = [(str(i), *span) for i, span in enumerate(pairwise(offsets))]
        return _attribute_tokens(tokenizer, text, sections, crossing)

    return with_mapped_columns(docs, [to_valid_utf8(text_col)], _SCHEMA, count_tokens)


def attribute_to_fields(
    df: DataFrame,
    tokenizer: SpanTokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    crossing: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Count tokens per column in ``fields``, encoded as one text joined by ``separator``.

    Separators are not attributed to any field. A null field is skipped along with its separator.
    """

    def count_tokens(*values: str | None) -> tuple:
        field_values = zip(fields, values, strict=True)
        non_null_fields = {
            name: text for name, text in field_values if text is not None
        }
        sections, start = [], 0
        for name, text in non_null_fields.items():
            sections.append((name, start, start + len(text)))
            start += len(text) + len(separator)
        return _attribute_tokens(
            tokenizer, separator.join(non_null_fields.values()), sections, crossing
        )

    return with_mapped_columns(
        df, [to_valid_utf8(field) for field in fields], _SCHEMA, count_tokens
    )


def _attribute_tokens(
    tokenizer: SpanTokenizer,
    text: str,
    sections: Sequence[Section],
    crossing: CrossingPolicy,
) -> tuple:
    if not text:
        return 0, 0, [(*section, 0.0) for section in sections]
    starts, ends = tokenizer.spans(text)
    boundaries = np.array([section[1:] for section in sections], np.int64).reshape(
        -1, 2
    )

    # Only the first token that ends after a boundary can cross it.
    n_tokens_before = np.searchsorted(ends, boundaries, "right")
    token_idx = np.minimum(n_tokens_before, len(ends) - 1)
    is_crossing = (starts[token_idx] < boundaries) & (boundaries < ends[token_idx])
    fraction = _fraction_before(
        boundaries - starts[token_idx], ends[token_idx] - boundaries, crossing
    )
    token_counts = np.diff(n_tokens_before + is_crossing * fraction).ravel().tolist()

    section_counts = [
        (*section, count) for section, count in zip(sections, token_counts, strict=True)
    ]
    return len(starts), len(set(token_idx[is_crossing].tolist())), section_counts


def _fraction_before(
    chars_before: np.ndarray, chars_after: np.ndarray, crossing: CrossingPolicy
) -> np.ndarray | float:
    """Return the fraction of a crossing token attributed to the text before the boundary."""
    match CrossingPolicy(crossing):
        case CrossingPolicy.FIRST:
            return 1.0
        case CrossingPolicy.LAST:
            return 0.0
        case CrossingPolicy.MAJORITY:
            return (chars_before >= chars_after).astype(float)
        case CrossingPolicy.SPLIT:
            return chars_before / (chars_before + chars_after)
