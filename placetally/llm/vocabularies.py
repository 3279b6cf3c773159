"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str | Path | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``.

    Operators send the contents to the executors, so executors do not need a local copy.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
