"""Loaders for Hugging Face and SentencePiece tokenizer files, each using its native library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from haunts.llm.kernels.batches import as_lists, lengths_to_offsets
from haunts.llm.kernels.segments import SegmentBoundaries, SegmentEncoder

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_RUN_LENGTH = 128

# Covers every combination of words, punctuation and whitespace that determines whether a boundary type is safe.
_PROBE_TEXT = " It's one of the, two.  In a\nb!\n\n c?! (d): e;f 12 345.6 g... U.S. x&y C# é.ü ß 中 文\t h \n i.e. www.a.com "


@dataclass(frozen=True)
class LoadedTokenizer:
    """A tokenizer. ``ids`` encodes a batch of strings, and ``specials`` lists strings that may be special tokens.

    If the tokenizer prepends a space to each text (``adds_space``), the input to ``ids`` includes that space.
    """

    ids: Callable[[list[str]], pa.ListArray]
    adds_space: bool
    specials: tuple[str, ...] = ()

    def counter(self) -> SegmentEncoder:
        """Return an encoder that stores only the token count of each segment."""
        return SegmentEncoder(
            lambda segments: self.ids(segments).value_lengths().cast("int64"),
            self._safe(),
            self.adds_space,
        )

    def encoder(self, boundaries: SegmentBoundaries | None = None) -> SegmentEncoder:
        return SegmentEncoder(self.ids, boundaries or self._safe(), self.adds_space)

    def _safe(self) -> SegmentBoundaries:
        """Return the finest boundaries that preserve the probe text's token ids. A tokenizer may allow none."""
        probe = _PROBE_TEXT + "".join(
            f"a {special} b{special}.c " for special in self.specials
        )
        expected_ids = self.ids([" " * self.adds_space + probe])[0].as_py()
        for boundaries in (
            SegmentBoundaries(spaces=True, marks=True),
            SegmentBoundaries(spaces=True),
        ):
            if (
                self.encoder(boundaries).ids(pa.array([probe]))[0].tolist()
                == expected_ids
            ):
                return boundaries
        return SegmentBoundaries()


def load_tokenizer(suffix: str, content: bytes) -> LoadedTokenizer:
    """Load a tokenizer from its file ``content``, with BOS/EOS tokens, truncation and padding disabled."""
    return TOKENIZER_LOADERS[suffix](content)


def _load_json_tokenizer(content: bytes) -> LoadedTokenizer:
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            TOKEN_IDS_TYPE,
        )

    added_tokens = tokenizer.get_added_tokens_decoder()
    probes = [_PROBE_TEXT[start : start + 7] for start in range(len(_PROBE_TEXT))]
    fast_paths = (
        partial(_encode_concatenated, encode_each, token.content, token_id)
        for token_id, token in added_tokens.items()
    )
    encode = next(
        (
            fast_path
            for fast_path in fast_paths
            if fast_path(probes) == encode_each(probes)
        ),
        encode_each,
    )
    return LoadedTokenizer(
        encode,
        adds_space=False,
        specials=tuple(token.content for token in added_tokens.values()),
    )


def _encode_concatenated(
    encode: Callable, separator: str, separator_id: int, texts: list[str]
) -> pa.ListArray:
    """Encode short texts in chunks joined by a special token, since per-call overhead exceeds the cost of a word."""
    chunks = [
        separator.join([*texts[start : start + _RUN_LENGTH], ""])
        for start in range(0, len(texts), _RUN_LENGTH)
    ]
    ids = encode(chunks).flatten().to_numpy()
    sep_positions = np.flatnonzero(ids == separator_id)
    if len(sep_positions) != len(texts):
        return encode(texts)
    return as_lists(
        np.delete(ids, sep_positions),
        np.append(0, sep_positions - np.arange(len(sep_positions))),
    )


def _load_sentencepiece_tokenizer(content: bytes) -> LoadedTokenizer:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    adds_space = processor.normalize("a") != "a"

    def encode(texts: list[str]) -> pa.ListArray:
        texts = [text[adds_space:] for text in texts]
        return pa.array(
            processor.encode(texts, num_threads=1) if texts else [], TOKEN_IDS_TYPE
        )

    return LoadedTokenizer(encode, adds_space)


def make_piece_decoder(content: bytes) -> Callable[[pa.ListArray], pa.Array]:
    """Build a SentencePiece decoder for lists of token ids. Out-of-vocabulary ids decode as the unknown token."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < processor.get_piece_size()), ids, processor.unk_id()
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                processor.decode(ids[start:stop].tolist())
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    return decode


TOKENIZER_LOADERS = {
    ".json": _load_json_tokenizer,
    ".model": _load_sentencepiece_tokenizer,
}
