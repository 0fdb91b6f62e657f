"""Tokenize text for search. A word is a run of ASCII letters, digits and non-ASCII characters."""

import string

import numpy as np
import pyarrow as pa

from storelake.llm.batches import lengths_to_offsets, pack_bytes, unpack_bytes

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}

# Translation table for UTF-8 bytes: lowercases A-Z and maps every word delimiter to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def extract_words(text: str | None) -> list[bytes]:
    """Return the words of a text with A-Z lowercased, or an empty list for null."""
    return (text or "").encode().translate(_NORMALIZATION_TABLE).split()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Vectorized ``extract_words``: return a flat array of words and each text's offset into it."""
    data, text_offsets = unpack_bytes(texts)
    # Insert a space before each text and after the last one so that every word is delimited.
    padded = np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[
        np.insert(data, text_offsets, ord(" "))
    ]
    in_word = padded != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = pack_bytes(
        padded[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return words, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
