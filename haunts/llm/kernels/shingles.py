"""Word shingle hashing and detection of shingles that are unique to one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haunts.llm.kernels.batches import (
    as_lists,
    slice_by_bytes,
    lengths_to_offsets,
    group_into_lists,
)

_BATCH_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SAMPLE_BUCKETS = 1024


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return a text's sorted, distinct 64-bit shingle hashes. Lowercasing and whitespace splitting are ASCII-only."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_lists(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, shingle_sets in _sets(batches, width):
        shingles = as_lists(
            np.concatenate(shingle_sets),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )
        yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles})


def deal_shingles(
    batches: Iterator[pa.RecordBatch], width: int, share: float, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and 128-bit fingerprint, plus a fixed ``share`` of all hashes partitioned by shard.

    Two documents are enough to prove that a shingle is shared, so each batch emits at most two to avoid hot keys.
    """
    for doc_ids, shingle_sets in _sets(batches, width):
        sizes = np.array(list(map(len, shingle_sets)), np.int64)
        shingles = np.concatenate(shingle_sets)
        shingle_doc_ids = np.repeat(doc_ids, sizes)
        sampled = np.flatnonzero(shingles % SAMPLE_BUCKETS < share * SAMPLE_BUCKETS)
        sampled = sampled[np.argsort(shingles[sampled])]
        capped = np.sort(
            np.concatenate(
                [
                    sampled[:2],
                    sampled[2:][shingles[sampled[2:]] != shingles[sampled[:-2]]],
                ]
            )
        )
        shingle_shards = shingles[capped] // SAMPLE_BUCKETS % shards
        shingle_rows = group_into_lists(
            shingle_shards,
            "shard",
            shingles=shingles[capped],
            holders=shingle_doc_ids[capped],
        )
        high, low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), "<i8")
            .reshape(-1, 2)
            .T
        )
        doc_shards = (doc_ids.view(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
            np.int64
        ) % shards
        doc_metadata = {
            "shard": doc_shards,
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "high": high,
            "low": low,
        }
        yield from pa.concat_tables(
            [pa.table(shingle_rows), pa.table(doc_metadata)], promote_options="default"
        ).to_batches()


def count_unshared(shard: pa.Table) -> pa.Table:
    """Return the shard's document metadata rows and its per-document counts of shingles unique to that document."""
    shingles, shingle_doc_ids = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("shingles", "holders")
    )
    order = np.argsort(shingles)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = shingles[order[1:]] != shingles[order[:-1]]
    doc_ids, counts = np.unique(
        shingle_doc_ids[order[is_boundary[1:] & is_boundary[:-1]]], return_counts=True
    )
    doc_metadata = shard.select(["doc_id", "n_shingles", "high", "low"]).drop_null()
    return pa.concat_tables(
        [doc_metadata, pa.table({"doc_id": doc_ids, "n_unshared": counts})],
        promote_options="default",
    )


def _sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _BATCH_BYTES):
            texts = batch["text"][rows].cast(pa.large_binary())
            yield batch["doc_id"][rows].to_numpy(), [
                shingle_set(text.as_py(), width) for text in texts
            ]
