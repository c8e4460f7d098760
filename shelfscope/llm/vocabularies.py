"""Locate tokenizer files, which are read on the driver and sent to the executors."""

import os
from pathlib import Path


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)
