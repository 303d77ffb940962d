"""Utilities for slicing Arrow batches and converting their buffers to and from NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

_SLICE_ROWS = 1024


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise hold their peak memory in all later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``target_bytes`` each, regardless of row count.

    Unused memory is released after the last slice has been processed.
    """
    byte_offsets = text_bytes(texts)[1][:-1]
    start_rows = np.unique(byte_offsets // target_bytes, return_index=True)[1]
    yield from (
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    )
    release_memory()


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` and return the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def group_into_lists(
    keys: np.ndarray, key_name: str, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Collect ``columns`` into one row of lists per key, which is far cheaper to shuffle than a row per entry."""
    order = np.argsort(keys, kind="stable")
    unique_keys, sizes = np.unique(keys, return_counts=True)
    lists = {
        column: as_lists(values[order], lengths_to_offsets(sizes))
        for column, values in columns.items()
    }
    return {key_name: pa.array(unique_keys.astype(np.int64)), **lists}


def iter_build_probe_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Yield the build and probe sides of each group in a partition sorted by ``key_columns``, then ``visiting``.

    The build side is returned as a single batch. The probe side (``visiting`` is true) can be arbitrarily large,
    so it is streamed in small batches. Groups with no build rows are skipped.
    """

    def iter_slices() -> Iterator[tuple[list[int], bool, pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack(
                [
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in (*key_columns, "visiting")
                ]
            )
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise(
                sorted(
                    {
                        *boundaries.tolist(),
                        *range(0, len(batch), _SLICE_ROWS),
                        len(batch),
                    }
                )
            ):
                yield keys[start, :-1].tolist(), bool(keys[start, -1]), batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        sides = groupby(group, itemgetter(1))
        is_probe, chunks = next(sides)
        if not is_probe:
            build_batch = pa.concat_batches([chunk for *_, chunk in chunks])
            yield build_batch, (
                chunk for _, probe_chunks in sides for *_, chunk in probe_chunks
            )
    release_memory()
