"""Tests for sequence packing against a sequential best-fit-decreasing reference and the tokenizer's token IDs."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haunts.llm import queries
from haunts.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from haunts.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_path(queries.TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def best_fit(lengths, capacity):
    """Pack ``lengths`` using best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def assert_best_fit(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths.values()) == best_fit(
        [row.length for row in rows], capacity
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=150))
def test_slot_plan_matches_sequential_best_fit(lengths):
    sequence_lengths = defaultdict(int)
    for run in plan_slots(Counter(lengths), 24):
        for slot in range(run.slots):
            sequence, position = divmod(slot, run.per_sequence)
            assert (
                sequence_lengths[run.first_sequence + sequence]
                == run.first_offset + position * run.length
            )
            sequence_lengths[run.first_sequence + sequence] += run.length
    assert sorted(sequence_lengths.values()) == best_fit(lengths, 24)


def test_slot_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length + length**2 for length in range(1, 1025)}
    runs = plan_slots(histogram, 1024)
    assert sum(run.slots for run in runs) == sum(histogram.values())
    assert len(runs) < 10_000


def test_packing_preserves_all_tokens_of_edge_case_and_long_texts(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 3000), " a" * 15, " a" * 16, " a" * 31]
    packed = pack_pieces(
        chunk_documents(
            with_conflicting_columns(make_corpus(spark, texts), "length"),
            TOKENIZER_PATH,
            16,
            2,
        ),
        16,
    )
    rows = sorted(packed.collect(), key=lambda row: row.piece)
    assert_best_fit(rows, 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens_by_doc == dict(enumerate(map(ids_of, texts)))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 3)] * 7 + [(None, None, 2)], "doc_id long, piece int, length int"
    )
    rows = pack_pieces(
        with_conflicting_columns(pieces, "rank", "lane", "row", "slots", "offset"), 8
    ).collect()
    assert len(rows) == 8 and all(row.rank == row.slots == "theirs" for row in rows)
    assert_best_fit(rows, 8)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            chunk_documents(make_corpus(spark, []), TOKENIZER_PATH, 16, 2), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_packs_every_document(spark, small_folder):
    rows = queries.packed_pieces(spark, small_folder).collect()
    assert_best_fit(rows, 1024)
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in read_texts(small_folder).items()
    }
    assert len(rows) == sum(
        math.ceil(len(tokens) / 1024) for tokens in tokens_by_doc.values()
    )
    assert sum(row.length for row in rows) == sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
