"""Viterbi segmentation into SentencePiece pieces, reusing the computation for common prefixes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import pyarrow as pa

from haunts.llm.kernels.vocabularies import TOKEN_IDS_TYPE, LoadedTokenizer

# In a unigram model, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 500_000

# A node is (best score, best path). A path is a linked list: either empty or (previous path, last piece).
Node = tuple[float, tuple]


class PieceLattice:
    """Finds the best segmentation of words into pieces.

    In a unigram model, a path's score is the sum of its piece scores. In a BPE model (``merges``), scores only rank
    the merges, and the correct path is the only one in which every pair of adjacent pieces is reproduced by running
    BPE on that pair alone. Every valid BPE transition therefore scores 0, and all other transitions are excluded.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        self._stays_apart: dict[tuple[str, str], bool] = {}
        self._step = self._merge_step if merges else self._unigram_step

    def segment(self, words: Sequence[str]) -> list[list[str]]:
        """Split each word into pieces.

        Visiting the words in sorted order is a depth-first traversal of their trie. ``forward`` holds the best score
        and path for each prefix, so each word resumes from its longest common prefix with the previous word.
        """
        pieces_by_word = {}
        forward = [(0.0, ())]
        prev_word = ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del forward[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                start = end - 1
                while start and word[start - 1 : end] in self._endings:
                    start -= 1
                forward.append(self._step(forward, word, start, end))
            pieces_by_word[word], prev_word = _backtrack_pieces(forward[-1][1]), word
        return [pieces_by_word[word] for word in words]

    def _unigram_step(
        self, forward: list[Node], word: str, min_start: int, end: int
    ) -> Node:
        best_score, best_start = -math.inf, end - 1
        for start in range(min_start, end):
            fallback_score = self._unknown_score if start == end - 1 else -math.inf
            score = forward[start][0] + self._scores.get(
                word[start:end], fallback_score
            )
            if score > best_score:
                best_score, best_start = score, start
        return best_score, (forward[best_start][1], word[best_start:end])

    def _merge_step(
        self, forward: list[Node], word: str, min_start: int, end: int
    ) -> Node:
        for start in range(min_start, end - 1):
            piece = word[start:end]
            if piece in self._scores:
                path = forward[start][1]
                pair = (path[1] if path else "", piece)
                allowed = self._stays_apart.get(pair)
                if allowed or (allowed is None and self._try_pair(pair)):
                    return 0.0, (path, piece)
        return 0.0, (forward[-1][1], word[end - 1])

    def _try_pair(self, pair: tuple[str, str]) -> bool:
        """Check and cache whether BPE reproduces ``pair``, merging by highest score with ties broken leftmost."""
        symbols = list("".join(pair))
        get_score = self._scores.get
        no_merge = -math.inf
        merge_scores = [
            get_score(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], no_merge
                )
        if len(self._stays_apart) >= _MAX_CACHED_PAIRS:
            self._stays_apart.clear()
        self._stays_apart[pair] = symbols == [piece for piece in pair if piece]
        return self._stays_apart[pair]


def load_lattice_tokenizer(content: bytes) -> LoadedTokenizer:
    """Load a tokenizer backed by ``PieceLattice``. SentencePiece only parses the model and normalises the words."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    ]
    id_by_piece = {model.id_to_piece(i): i for i in piece_ids}
    lattice = PieceLattice(
        {piece: model.get_score(i) for piece, i in id_by_piece.items()},
        _is_bpe_model(model),
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    unk_id = model.unk_id()
    prefix = " " if model.normalize("a") != "a" else ""

    def pieces_to_ids(pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in id_by_piece:
                ids.append(id_by_piece[piece])
            elif byte_ids[0] != unk_id:
                ids.extend(byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids

    def encode(segments: list[str]) -> pa.ListArray:
        words = model.normalize([segment.removeprefix(prefix) for segment in segments])
        # The normaliser adds a word-start marker to every input, but a segment may be a word's trailing punctuation.
        words = [
            word if segment.startswith(prefix) else word[1:]
            for segment, word in zip(segments, words)
        ]
        return pa.array(
            list(map(pieces_to_ids, lattice.segment(words))), TOKEN_IDS_TYPE
        )

    return LoadedTokenizer(encode, adds_space=bool(prefix))


def _backtrack_pieces(path: tuple) -> list[str]:
    pieces = []
    while path:
        path, piece = path
        pieces.append(piece)
    return pieces[::-1]


def _is_bpe_model(model) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
