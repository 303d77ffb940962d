"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from haunts.llm.kernels.vocabularies import TOKENIZER_LOADERS

MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[tuple[str, bytes]]:
    """Broadcast a tokenizer file's suffix and contents. The file only needs to exist on the driver."""
    file = Path(path)
    if file.suffix not in TOKENIZER_LOADERS:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(TOKENIZER_LOADERS)}, unlike {path}"
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast((file.suffix, file.read_bytes()))
