"""Lossless compression of arrays into single binary values to reduce storage and shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.batches import as_lists


def pack_numbers(values: np.ndarray) -> bytes:
    """Flatten and compress non-negative integers, split into byte planes because high-order bytes vary little."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = (
        values.astype(f"<u{width}").ravel().view(np.uint8).reshape(-1, width).T
    )
    return bytes([width]) + _compress(byte_planes.tobytes())


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = np.frombuffer(_decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return (
        np.column_stack(tuple(byte_planes))
        .view(f"<u{data[0]}")
        .ravel()
        .astype(np.int64)
    )


def pack_words(words: pa.BinaryArray) -> bytes:
    """Compress a non-empty array of words. Words must not contain spaces."""
    return _compress(
        pc.binary_join(as_lists(words, np.array([0, len(words)])), b" ")[0].as_py()
    )


def unpack_words(packed: pa.BinaryScalar) -> pa.BinaryArray:
    return pc.split_pattern(pa.array([_decompress(packed.as_py())]), " ").flatten()


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(
        data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True
    )
