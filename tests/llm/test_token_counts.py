"""Test token counts against full-text encodings from the reference tokenizer libraries."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from haunts.llm import queries
from haunts.llm.kernels import segments
from haunts.llm.kernels.batches import slice_by_bytes
from haunts.llm.kernels.vocabularies import load_tokenizer
from haunts.llm.token_counts import count_tokens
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

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TRICKY_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"ab 1.,'s\n\t!é中  \u0085▁", "  ", "<|endoftext|>"])
).map("".join)


@cache
def library_count(name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    processor = SentencePieceProcessor(model_file=tokenizer_path(name))
    return lambda text: len(processor.encode(text or ""))


@cache
def counter(name):
    path = Path(tokenizer_path(name))
    return load_tokenizer(path.suffix, path.read_bytes()).counter()


@pytest.mark.parametrize("name", FILES)
def test_edge_case_token_counts_match_reference(spark, name):
    actual = collect_by_id(
        count_tokens(
            with_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS), "n_tokens"),
            tokenizer_path(name),
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert actual[doc_id].n_tokens == library_count(name)(text)
        assert actual[doc_id].n_bytes == len((text or "").encode())
        assert actual[doc_id]["odd.name"] == "theirs"


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=150, database=None)
@given(texts=st.lists(TRICKY_TEXT_STRATEGY, max_size=4), window=st.integers(1, 40))
def test_counts_are_independent_of_window_boundaries(name, texts, window):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "WINDOW_BYTES", window)
        patch.setattr(segments, "MEMO_BYTES", 200)
        assert counter(name).sums(pa.array(texts, pa.string())).tolist() == list(
            map(library_count(name), texts)
        )


def test_counts_all_tokens_in_text_spanning_multiple_windows(spark):
    paragraph = " " + generate_prose(1, 1000)
    repeats = 2 * segments.WINDOW_BYTES // len(paragraph)
    actual = (
        count_tokens(
            make_corpus(spark, [paragraph * repeats]), tokenizer_path(FILES[0])
        )
        .select("n_tokens")
        .first()
    )
    assert actual.n_tokens == repeats * library_count(FILES[0])(paragraph)


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    model = models.BPE(
        {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}, [("f", " "), ("f ", "t")]
    )
    tokenizer = load_tokenizer(".json", Tokenizer(model).to_str().encode())
    assert tokenizer.counter().sums(pa.array(["f t"])).tolist() == [1]


def test_batches_are_balanced_by_bytes_not_rows():
    texts = pa.array(["x" * 100, *"abcdefghij" * 10, "y" * 100])
    assert [batch.stop - batch.start for batch in slice_by_bytes(texts, 100)] == [
        1,
        100,
        1,
    ]


def test_accepts_empty_input_and_rejects_unsupported_file_extension(spark):
    assert (
        count_tokens(make_corpus(spark, []), tokenizer_path(FILES[0])).collect() == []
    )
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(make_corpus(spark, []), "vocabulary.txt")


def test_query_counts_tokens_for_every_document_without_shuffle(spark, small_folder):
    result = queries.token_counts(spark, small_folder)
    expected = {
        doc_id: library_count(FILES[0])(text)
        for doc_id, text in read_texts(small_folder).items()
    }
    actual = collect_by_id(result)
    assert {doc_id: row.n_tokens for doc_id, row in actual.items()} == expected
    assert all(row.over_limit == (row.n_tokens > 1024) for row in actual.values())
    assert "Exchange" not in physical_plan(result)
