"""Dictionary-encoded words for a batch of texts, so that string operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.batches import slice_by_bytes

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class WordBatch:
    """The words of ``n_texts`` texts. Word ``n`` has text index ``owners[n]`` and value ``spellings[codes[n]]``."""

    n_texts: int
    owners: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_array = word_lists.flatten().dictionary_encode()
        text_indices = word_lists.value_parent_indices().to_numpy()
        codes = dict_array.indices.to_numpy()
        is_nonempty = codes != dict_array.dictionary.index("").as_py()
        return cls(
            len(texts),
            text_indices[is_nonempty],
            codes[is_nonempty],
            dict_array.dictionary,
        )

    def lengths(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.n_texts)

    def places(self, mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the words selected by a boolean ``mask`` over ``spellings``."""
        return np.flatnonzero(np.asarray(mask)[self.codes])

    def per_text(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.owners[positions], weights, self.n_texts)


def iter_word_batches(texts: pa.Array) -> Iterator[tuple[slice, WordBatch]]:
    """Split ``texts`` into chunks of a few megabytes and yield each chunk's row slice and ``WordBatch``."""
    return (
        (rows, WordBatch.of(texts[rows]))
        for rows in slice_by_bytes(texts, _BATCH_BYTES)
    )
