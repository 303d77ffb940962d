"""Test the lattice encoder against sentencepiece and brute force, and check encode/decode round trips."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haunts.llm import queries
from haunts.llm.kernels.piece_lattice import PieceLattice, load_lattice_tokenizer
from haunts.llm.sentence_pieces import decode_pieces, encode_pieces
from haunts.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)


@cache
def encoder():
    return load_lattice_tokenizer(Path(MODEL_PATH).read_bytes()).encoder()


def segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [word[:end], *rest] for rest in segmentations(word[end:], pieces)
            )


def test_edge_case_and_long_texts_match_reference_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), " " * 70 + "x"]
    documents = with_conflicting_columns(make_corpus(spark, texts), "ids", "decoded")
    actual = collect_by_id(
        decode_pieces(encode_pieces(documents, MODEL_PATH), MODEL_PATH)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == REFERENCE_PROCESSOR.encode(text or "")
        assert actual[doc_id].decoded == (text or "")
        assert actual[doc_id]["odd.name"] == "theirs"


@settings(deadline=None, max_examples=400, database=None)
@given(st.one_of(st.text("aeinrst  ▁.-=\n", max_size=60), st.text(max_size=20)))
def test_bpe_encoding_matches_reference_for_arbitrary_text(text):
    assert encoder().ids(pa.array([text]))[0].tolist() == REFERENCE_PROCESSOR.encode(
        text
    )


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(0)
    pieces = [
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    words = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(300)]
    for word, path in zip(words, PieceLattice(scores, merges=False).segment(words)):
        assert "".join(path) == word
        best_score = max(
            sum(map(scores.get, candidate)) for candidate in segmentations(word, scores)
        )
        assert sum(map(scores.get, path)) == pytest.approx(best_score)


def test_unigram_out_of_vocabulary_character_is_a_separate_piece():
    assert PieceLattice({"a": -1.0, "aa": -1.5}, merges=False).segment(["aa?a"]) == [
        ["aa", "?", "a"]
    ]


def test_shared_prefix_is_scored_once():
    class StepCountingLattice(PieceLattice):
        steps = 0

        def _unigram_step(self, *args):
            self.steps += 1
            return super()._unigram_step(*args)

    lattice = StepCountingLattice({"a": -1.0, "b": -1.0}, merges=False)
    lattice.segment(["aaab", "b", "aaaa", "aaa"])
    assert lattice.steps == len({"a", "aa", "aaa", "aaaa", "aaab", "b"})


def test_decodes_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -5, 10**6])], "doc_id long, ids array<int>"
    )
    actual = collect_by_id(decode_pieces(df, MODEL_PATH))
    assert [actual[doc_id].decoded for doc_id in range(3)] == [
        "",
        "",
        REFERENCE_PROCESSOR.decode([REFERENCE_PROCESSOR.unk_id()] * 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(make_corpus(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_query_encodes_every_document_once(spark, small_folder):
    result = queries.piece_encodings(spark, small_folder)
    actual = collect_by_id(result)
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        doc_id: REFERENCE_PROCESSOR.encode(text)
        for doc_id, text in read_texts(small_folder).items()
    }
    assert all(row.round_trip for row in actual.values())
    assert physical_plan(result).count("encoded(") == 1
