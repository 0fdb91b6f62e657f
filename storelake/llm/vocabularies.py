"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

# Vocabulary files used by the reports and the corpus pipeline.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving a relative path against ``TOKENIZER_DIR``.

    Only the submitting machine reads the file. Executors receive the vocabulary with their tasks.
    """
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / path).read_bytes()
