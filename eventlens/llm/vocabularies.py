"""Locate and load tokenizer files. They are read on the client and shipped to the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``$TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    vocab_path = (
        Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    )
    if vocab_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{vocab_path} is too large to be a tokenizer's vocabulary")
    return vocab_path.read_bytes()
