"""Locate the vocabulary files of public tokenizers. They are read once and sent to the executors."""

import os
from pathlib import Path


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``filename`` in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
