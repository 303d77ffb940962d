"""Kernels for counting and scoring unigrams and bigrams in blocks of dictionary-encoded documents.

A block is a single row whose tokens are indices into its own dictionary, ``spellings``. Each document ends with
``BORDER``, which is also the context of its first word. A word's global id is assigned by the shard it hashes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haunts.llm.kernels.batches import as_lists, lengths_to_offsets, release_memory
from haunts.llm.kernels.compact import (
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
)
from haunts.llm.kernels.words import WordBatch, iter_word_batches

# The end-of-document token, which cannot collide with a word, and the id of all out-of-vocabulary words.
BORDER, UNKNOWN = b"\n", 0
MODELS = ("background", "target")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in iter_word_batches(batch["text"]):
            encoded = _normalize_words(words).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy()[words.codes],
                minlength=len(encoded.dictionary),
            )
            yield pa.record_batch({"word": encoded.dictionary, "count": counts})


def encode(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Encode whole documents into blocks of about ``block_size`` tokens, with per-fold word ``counts``."""
    for _, chunks in groupby(_iter_token_chunks(batches, block_size), itemgetter(0)):
        _, documents, words = zip(*chunks)
        yield _build_block(
            pa.concat_batches(documents), pa.concat_arrays(words).dictionary_encode()
        )
    release_memory()


def tally_words(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one request per block and shard, containing words, their counts and delta-encoded dictionary indices."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        words, counts = unpack_words(block["spellings"][0]), unpack_numbers(
            block["counts"][0]
        ).reshape(2, -1)
        hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64)
        header, shard_indices = _partition_by_shard(block, hashes % shards)
        payload = {
            "places": [
                pack_numbers(np.diff(indices, prepend=0)) for indices in shard_indices
            ],
            "spellings": [pack_words(words.take(indices)) for indices in shard_indices],
            "counts": [pack_numbers(counts[:, indices]) for indices in shard_indices],
        }
        yield pa.record_batch(header | payload)
    release_memory()


def lookup_words(
    shard: pa.Table, shards: int, vocab_cutoff: tuple[int, bytes] | None
) -> pa.Table:
    """Return global word ids (``numbers``) per request, plus ``unigrams`` by model and fold for background requests.

    The first response also carries the shard's ``totals``: its vocabulary size, followed by its token counts and
    out-of-vocabulary token counts, both by model and fold.
    """
    words = list(map(unpack_words, shard["spellings"]))
    encoded = pa.concat_arrays(words).dictionary_encode()
    target_flags = shard["is_target"].to_pylist()
    request_indices = np.split(
        encoded.indices.to_numpy(), np.cumsum(list(map(len, words)))[:-1]
    )
    unigrams = np.zeros((2, 2, len(encoded.dictionary)), np.int64)
    for indices, is_target, counts in zip(
        request_indices, target_flags, shard["counts"]
    ):
        unigrams[int(is_target)][:, indices] += unpack_numbers(counts).reshape(2, -1)

    vocab_indices = _select_vocabulary(
        encoded.dictionary, unigrams[1].sum(axis=0), vocab_cutoff
    )
    word_ids = np.full(len(encoded.dictionary), UNKNOWN, np.int64)
    word_ids[vocab_indices] = (
        UNKNOWN + 1 + shard["shard"][0].as_py() + shards * np.arange(len(vocab_indices))
    )
    is_unknown = word_ids == UNKNOWN
    totals = np.append(
        len(vocab_indices),
        [unigrams.sum(axis=2), unigrams[:, :, is_unknown].sum(axis=2)],
    )
    unigrams[:, :, is_unknown] = 0
    packed_unigrams = [
        None if is_target else pack_numbers(unigrams[:, :, idx])
        for idx, is_target in zip(request_indices, target_flags)
    ]
    responses = {
        "numbers": [pack_numbers(word_ids[indices]) for indices in request_indices],
        "unigrams": pa.array(packed_unigrams, pa.binary()),
        "totals": [totals.tolist(), *[None] * (len(request_indices) - 1)],
    }
    return pa.table(
        {name: shard[name] for name in ("block", "shard", "places")} | responses
    )


def count_block_bigrams(rows: pa.Table, shards: int) -> pa.Table:
    """Count distinct bigrams from a block and its word lookup responses, emitting one request per shard.

    ``contexts`` holds sorted, delta-encoded word ids, and ``words`` stores the fold in its lowest bit.
    """
    block = _get_block_row(rows)
    word_ids = _align_word_responses(rows, "numbers", 1)[0]
    (context, word, fold), bigram_indices = _extract_bigrams(block, word_ids)
    context, word, counts = (
        word_ids[context],
        word_ids[word],
        np.bincount(bigram_indices),
    )
    header, shard_indices = _partition_by_shard(
        block, _bigram_shard(context, word, shards)
    )
    payload = {
        "contexts": [
            pack_numbers(np.diff(context[indices], prepend=0))
            for indices in shard_indices
        ],
        "words": [
            pack_numbers(word[indices] << 1 | fold[indices])
            for indices in shard_indices
        ],
        "counts": [pack_numbers(counts[indices]) for indices in shard_indices],
    }
    return pa.table(header | payload)


def answer_tallies(shard: pa.Table) -> pa.Table:
    """For each background request, return the out-of-fold counts of its bigrams in both corpora."""
    contexts = [np.cumsum(unpack_numbers(deltas)) for deltas in shard["contexts"]]
    words, counts = (
        np.concatenate(list(map(unpack_numbers, shard[name])))
        for name in ("words", "counts")
    )
    sizes = np.array(list(map(len, contexts)))
    target_flags = shard["is_target"].to_numpy()
    bigram_ids = _factorize(
        _factorize(np.concatenate(contexts)) * len(words) + _factorize(words >> 1)
    )
    keys = bigram_ids * 2 + (words & 1)
    totals = np.zeros((2, 2 * bigram_ids.max() + 2), np.int64)
    is_target = np.repeat(target_flags, sizes)
    for model_totals, mask in zip(totals, (~is_target, is_target)):
        np.add.at(model_totals, keys[mask], counts[mask])
    other_fold_keys = np.split(keys ^ 1, np.cumsum(sizes)[:-1])
    packed_counts = [
        pack_numbers(totals[:, other_fold_keys[row]])
        for row in np.flatnonzero(~target_flags)
    ]
    return (
        shard.select(["block", "shard"])
        .filter(~target_flags)
        .append_column("pairs", pa.array(packed_counts, pa.binary()))
    )


def score_block(
    rows: pa.Table, responses: pa.Table, totals: np.ndarray, prior: float, shards: int
) -> pa.Table:
    """Return each document's token count and mean loss in bits under both models."""
    block = _get_block_row(rows)
    word_ids = _align_word_responses(rows, "numbers", 1)[0]
    (context, word, fold), bigram_indices = _extract_bigrams(block, word_ids)
    shard_order = np.argsort(
        _bigram_shard(word_ids[context], word_ids[word], shards), kind="stable"
    )
    fold = 1 - fold
    vocab_size, (token_totals, unknown_totals) = totals[0] + 1, totals[1:].reshape(
        2, 2, 2, 1
    )
    unigrams = np.where(
        word_ids == UNKNOWN,
        unknown_totals,
        _align_word_responses(rows, "unigrams", 4).reshape(2, 2, -1),
    )
    scales = (token_totals + 1).min(axis=0) / (token_totals + 1)
    lengths = unpack_numbers(block["lengths"][0])
    scores = {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths}
    counts = _hstack_responses(responses.sort_by("shard")["pairs"], 2)
    for name, model_counts, unigram_counts, n_tokens, scale in zip(
        MODELS, counts, unigrams, token_totals, scales
    ):
        bigram_counts = np.empty(len(shard_order))
        bigram_counts[shard_order] = model_counts
        bigram_counts = bigram_counts * scale[fold, 0]
        unigram_counts = unigram_counts * scale
        unigram_probs = (unigram_counts + 1) / (n_tokens * scale + vocab_size)
        losses = -np.log2(
            (bigram_counts + prior * unigram_probs[fold, word])
            / (unigram_counts[fold, context] + prior)
        )
        scores[f"{name}_loss"] = (
            np.add.reduceat(losses[bigram_indices], lengths_to_offsets(lengths)[:-1])
            / lengths
        )
    return pa.table(scores)


def _normalize_words(words: WordBatch) -> pa.Array:
    """Strip only trailing clause punctuation, since case and symbols help distinguish types of text."""
    return pc.ascii_rtrim(words.spellings, ".,;:")


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, pa.RecordBatch, pa.Array]]:
    """Yield chunks of consecutive documents, each with its task-local block id and unencoded tokens."""
    tokens_seen = 0
    for batch in batches:
        for rows, words in iter_word_batches(batch["text"]):
            lengths = words.lengths()
            dictionary = pa.concat_arrays(
                [pa.array([BORDER]), _normalize_words(words).cast(pa.binary())]
            )
            tokens = dictionary.take(np.insert(words.codes + 1, np.cumsum(lengths), 0))
            offsets = lengths_to_offsets(lengths + 1)
            documents = (
                batch[rows]
                .select(["doc_id", "fold"])
                .append_column("length", pa.array(lengths + 1))
            )
            block_ids, start_rows = np.unique(
                (tokens_seen + offsets[:-1]) // block_size, return_index=True
            )
            for block_id, (start, end) in zip(
                block_ids.tolist(), pairwise([*start_rows.tolist(), len(lengths)])
            ):
                yield block_id, documents.take(np.arange(start, end)), tokens[
                    offsets[start] : offsets[end]
                ]
            tokens_seen += len(tokens)


def _build_block(
    documents: pa.RecordBatch, encoded: pa.DictionaryArray
) -> pa.RecordBatch:
    folds = documents["fold"].to_numpy()
    lengths = documents["length"].to_numpy()
    codes = encoded.indices.to_numpy()
    order = _order_by_frequency(encoded.dictionary, np.bincount(codes))
    tokens = np.argsort(order)[codes]
    counts = np.bincount(
        np.repeat(folds, lengths) * len(order) + tokens, minlength=2 * len(order)
    )
    int_columns = {
        "folds": folds,
        "lengths": lengths,
        "tokens": tokens,
        "counts": counts,
    }
    return pa.record_batch(
        {
            "size": [len(tokens)],
            "doc_ids": as_lists(documents["doc_id"], np.array([0, len(documents)])),
            **{name: [pack_numbers(values)] for name, values in int_columns.items()},
            "spellings": [pack_words(encoded.dictionary.take(order))],
        }
    )


def _order_by_frequency(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return sort indices by descending count, then word, so ids compress well and are stable across task retries."""
    word_counts = pa.table({"count": counts, "word": words})
    return pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()


def _select_vocabulary(
    words: pa.Array, counts: np.ndarray, vocab_cutoff: tuple[int, bytes] | None
) -> np.ndarray:
    """Return the indices of ``BORDER`` and of words with target ``counts`` of at least 2 that rank above any cutoff."""
    in_vocab = counts >= 2
    if vocab_cutoff is not None:
        cutoff_count, cutoff_word = vocab_cutoff
        in_vocab &= (counts > cutoff_count) | (counts == cutoff_count) & np.asarray(
            pc.less(words, cutoff_word)
        )
    in_vocab |= np.asarray(pc.equal(words, BORDER))
    return np.flatnonzero(in_vocab)[
        _order_by_frequency(words.filter(in_vocab), counts[in_vocab])
    ]


def _partition_by_shard(
    block: pa.Table | pa.RecordBatch, shard_ids: np.ndarray
) -> tuple[dict[str, pa.Array], list[np.ndarray]]:
    """Return the header columns (``block, is_target, shard``) and the entry indices for each distinct shard."""
    shards, sizes = np.unique(shard_ids, return_counts=True)
    header = {
        name: pa.repeat(block[name][0], len(shards)) for name in ("block", "is_target")
    }
    shard_indices = np.split(
        np.argsort(shard_ids, kind="stable"), np.cumsum(sizes)[:-1]
    )
    return header | {"shard": pa.array(shards, pa.int64())}, shard_indices


def _get_block_row(rows: pa.Table) -> pa.Table:
    return rows.filter(rows["shard"].is_null())


def _hstack_responses(responses: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    return np.hstack(
        [unpack_numbers(response).reshape(n_rows, -1) for response in responses]
    )


def _align_word_responses(rows: pa.Table, column: str, n_rows: int) -> np.ndarray:
    """Combine a block's word lookup responses into a matrix with one column per word, in dictionary order."""
    responses = rows.select(["places", column]).drop_null()
    indices = np.concatenate(
        [np.cumsum(unpack_numbers(deltas)) for deltas in responses["places"]]
    )
    return _hstack_responses(responses[column], n_rows)[:, np.argsort(indices)]


def _extract_bigrams(
    block: pa.Table, word_ids: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return a block's distinct ``(context, word, fold)`` bigrams and the bigram index of each token.

    Context and word are both indices into ``word_ids``.
    """
    _, first_indices, ranks = np.unique(
        word_ids, return_index=True, return_inverse=True
    )
    tokens, folds, lengths = (
        unpack_numbers(block[name][0]) for name in ("tokens", "folds", "lengths")
    )
    tokens = ranks[tokens]
    keys = (np.roll(tokens, 1) * len(first_indices) + tokens) << 1 | np.repeat(
        folds, lengths
    )
    keys, bigram_indices = np.unique(keys, return_inverse=True)
    context, word = np.divmod(keys >> 1, len(first_indices))
    return (
        first_indices[context],
        first_indices[word],
        (keys & 1).astype(np.int8),
    ), bigram_indices


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode each distinct value as an integer code less than ``len(values)``."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _bigram_shard(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    """Hash each bigram to a shard. Both folds of a bigram map to the same shard."""
    return (((context * 0x9E3779B1 + word) * 0x2545F4914F6CDD1D >> 32) % shards).astype(
        np.min_scalar_type(shards)
    )
