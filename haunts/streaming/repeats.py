"""Streaming deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where the key first appears.

    Spark's streaming deduplication shuffles all rows for a key to one task, so deduplicate locally first.
    """
    return deduplicate_locally(df, key).dropDuplicates(list(key))


def deduplicate_locally(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow record batch, without a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{name: batch[name] for name in key}, "row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(
                list(key), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
