"""Best-fit bin packing of tokenised documents into training sequences, planned from a length histogram."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from haunts.functions.arrays import collect_in_order
from haunts.llm.frames import select_texts_with_id, quoted
from haunts.llm.kernels.batches import as_binary, slice_by_bytes, lengths_to_offsets
from haunts.llm.kernels.segments import WINDOW_BYTES
from haunts.llm.kernels.vocabularies import load_tokenizer
from haunts.llm.tokenizer_files import broadcast_tokenizer
from haunts.plans.scratch import materialize
from haunts.session import get_shuffle_partitions

_SALT_BUCKETS_PER_TASK = 4


class SlotRun(NamedTuple):
    """A run of ``slots`` slots for pieces of the same ``length``, assigned in rank order from ``first_rank``.

    The run spans consecutive sequences, each holding ``per_sequence`` slots starting at ``first_offset``.
    """

    length: int
    first_rank: int
    slots: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the tokens into pieces that fit in a sequence.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are split, and every piece
    after the first is full. ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian
    uint32 token ids. Null or empty text produces one piece containing only the end token.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(*tokenizer_broadcast.value).encoder()
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], WINDOW_BYTES * 7 // 8):
                ids, doc_lengths = encoder.ids(batch["text"][rows])
                ids = np.insert(ids, np.cumsum(doc_lengths), end_id).astype("<u4")
                doc_lengths = doc_lengths + 1
                piece_counts = -(-doc_lengths // capacity)
                row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_indices = (
                    np.arange(len(row_indices))
                    - lengths_to_offsets(piece_counts)[row_indices]
                )
                stop = (
                    doc_lengths[row_indices]
                    - (piece_counts[row_indices] - 1 - piece_indices) * capacity
                )
                start = np.maximum(stop - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": start,
                        "length": stop - start,
                        "ids": as_binary(ids, lengths_to_offsets(stop - start)),
                    }
                )

    return select_texts_with_id(documents).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length`` using best-fit decreasing.

    The plan covers the whole table but is computed only from its length histogram, which has at most ``capacity``
    rows. Each piece is then assigned a slot by its rank among pieces of the same length. Sequence ids are
    contiguous from 0. Ties in length are broken by the piece ids, and each duplicate row gets its own slot. Empty
    input returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(runs.T), SlotRun._fields))

    slot = col("rank") - col("first_rank")
    assigned = (
        _rank_within_length(pieces)
        .join(broadcast(plan), "length")
        .filter((slot >= 0) & (slot < col("slots")))
    )
    return assigned.select(
        "row.*",
        (col("first_sequence") + call_function("div", slot, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's tokens and its documents' start offsets."""
    grouped = packed.groupBy("sequence_id").agg(
        collect_in_order(struct("ids", "doc_id", "offset"), "offset").alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan best-fit decreasing packing from a length histogram, using ranges of identically filled sequences.

    Each length adds at most two ranges, and a range holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths, so the bound on the plan size depends only on ``capacity``, not on the piece counts.
    """
    runs, num_sequences = [], 0
    ranges: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = bisect_left(ranges, (length,))
            is_new = best_fit == len(ranges)
            free_space, first_sequence, available = (
                (capacity, num_sequences, remaining) if is_new else ranges.pop(best_fit)
            )
            # Once a sequence receives a piece, it remains the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_sequence, used))
            if is_new:
                num_sequences += used
            elif used < available:
                insort(ranges, (free_space, first_sequence + used, available - used))
    return runs


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return ``length, rank, row``, with a zero-based rank among pieces of the same length.

    Lengths are skewed because many pieces are full, so each length is salted. Rows are numbered within each salt
    bucket, then offset by the number of pieces of that length in the preceding buckets.
    """
    num_salts = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.select(
        col("length").cast("long"),
        pmod(xxhash64("doc_id", "piece"), lit(num_salts)).alias("lane"),
        struct(*map(quoted, pieces.columns)).alias("row"),
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (cumulative_count - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.select(
        "length", (col("before") + col("in_lane") - 1).alias("rank"), "row"
    )
