"""Segment-level text encoding with caching.

Texts are split at boundaries that no token can span, which bounds memory use regardless of text length. Most
segments are frequently repeated words, so each distinct segment is encoded only once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.batches import slice_by_bytes, text_bytes

WINDOW_BYTES = 4 << 20
ENCODE_CALL_BYTES = 16 << 10
MEMO_BYTES = 64 << 20

_SPACE = ord(" ")
# UTF-8 lead bytes of characters that are whitespace or may be normalised to whitespace.
_MAY_BE_BLANK = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:!?#$%&*\n"))


@dataclass(frozen=True)
class SegmentBoundaries:
    """The split points that are safe for a tokenizer: before a space or punctuation mark that follows a word."""

    spaces: bool = False
    marks: bool = False

    def find(
        self, data: np.ndarray, text_offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the boundary offsets from ``start`` to ``stop``. ``text_offsets`` always count as boundaries."""
        is_boundary = np.zeros(stop - start + 1, bool)
        if self.spaces:
            positions = start + np.flatnonzero(data[start:stop] == _SPACE)
            prev1, prev2, prev3 = (
                data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3)
            )
            lead_byte = np.where(
                prev1 < 0x80, prev1, np.where(prev2 >= 0xC0, prev2, prev3)
            )
            is_boundary[positions - start] = ~_MAY_BE_BLANK[lead_byte]
        if self.marks:
            positions = start + np.flatnonzero(_ENDS_WORD[data[start:stop]])
            is_boundary[positions - start] = _IS_LETTER[data[positions - 1]]
        text_ends = (
            text_offsets[(text_offsets > start) & (text_offsets <= stop)] - start
        )
        # Never split off a text's last byte, since a lone space may encode to no tokens.
        is_boundary[text_ends - 1] = False
        is_boundary[text_ends] = True
        return start + np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Splits texts into segments and applies ``encode``, which maps a list of strings to one Arrow value each.

    If ``adds_space`` is set, a space is prepended to every text. ``encode`` is called on sorted batches of about
    ``ENCODE_CALL_BYTES``.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        boundaries: SegmentBoundaries,
        adds_space: bool,
    ) -> None:
        self._encode = encode
        self._boundaries = boundaries
        self._adds_space = adds_space
        self._forget()

    def sums(self, texts: pa.Array) -> np.ndarray:
        """Sum the segment values of each text. Requires an ``encode`` that returns numbers."""
        totals = np.zeros(len(texts), np.int64)
        for text_indices, values in self._windows(texts):
            np.add.at(totals, text_indices, values.to_numpy())
        return totals

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their count per text. Requires an ``encode`` that returns id lists."""
        chunks = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(texts), np.int64)
        for text_indices, values in self._windows(texts):
            chunks.append(values.flatten().to_numpy())
            np.add.at(
                lengths,
                text_indices,
                values.value_lengths().to_numpy().astype(np.int64),
            )
        return np.concatenate(chunks), lengths

    def _windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the text index and encoded value of each segment, one byte window at a time."""
        if self._adds_space:
            texts = pc.binary_replace_slice(texts, 0, 0, " ")
        data, text_offsets = text_bytes(texts)
        last_offset = 0
        for start in range(0, len(data), WINDOW_BYTES):
            offsets = self._boundaries.find(
                data, text_offsets, start, min(start + WINDOW_BYTES, len(data))
            )
            offsets = np.concatenate([[last_offset], offsets[offsets > last_offset]])
            last_offset = offsets[-1]
            segments = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
            segments_per_text = np.diff(np.searchsorted(offsets[:-1], text_offsets))
            yield np.repeat(np.arange(len(texts)), segments_per_text), self._values(
                segments
            )

    def _values(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_values.nbytes > MEMO_BYTES:
            self._forget()
        dict_array = segments.dictionary_encode()
        matches = (
            pc.index_in(self._known, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(dict_array.dictionary.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = dict_array.dictionary.take(misses)
        values = [
            self._encode(uncached[rows].to_numpy(False).tolist())
            for rows in slice_by_bytes(uncached, ENCODE_CALL_BYTES)
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_values = pa.concat_arrays([self._known_values, *values])
        return self._known_values.take(cache_indices).take(dict_array.indices)

    def _forget(self) -> None:
        self._known, self._known_values = pa.array([], pa.large_string()), self._encode(
            []
        )
