"""Tokenizer file lookup and the serialization format for token ids."""

import os
from pathlib import Path

import numpy as np

# Token ids are packed into binary values as little-endian unsigned 32-bit integers. Spark copies
# each value as a single buffer, and training code reads it with ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")


def read_vocabulary(file: str | os.PathLike) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against ``TOKENIZER_DIR``.

    The file is read on the driver and its contents are shipped with the tasks.
    """
    path = Path(file)
    if path.name == os.fspath(file):
        path = os.environ.get("TOKENIZER_DIR", ".") / path
    return path.read_bytes()
