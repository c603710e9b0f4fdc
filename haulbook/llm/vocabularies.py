"""Helpers for locating and reading public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

# Tokenizers used in production.
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_VOCABULARY_FILE = "byte_bpe_50k.json"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file, which only needs to exist on the machine that submits the job.

    A relative ``name`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder and not Path(name).is_absolute():
        raise ValueError(
            f"give the full path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(folder or "", name).read_bytes()
