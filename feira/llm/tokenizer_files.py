"""Reading tokenizer vocabularies.

The files lie in the folder that the environment variable TOKENIZER_DIR names,
or in the folder given. They are read once, where the job is declared, and
their contents (about a megabyte) travel with the task code, so executors need
no such folder.
"""

from __future__ import annotations

import os


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Contents of the vocabulary file `name`."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
