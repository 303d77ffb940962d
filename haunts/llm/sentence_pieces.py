"""Encode text to SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from haunts.llm.frames import text_or_empty
from haunts.llm.kernels.batches import as_lists, slice_by_bytes, lengths_to_offsets
from haunts.llm.kernels.piece_lattice import load_lattice_tokenizer
from haunts.llm.kernels.segments import WINDOW_BYTES
from haunts.llm.kernels.vocabularies import make_piece_decoder
from haunts.llm.tokenizer_files import broadcast_tokenizer


def encode_pieces(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``: each text encoded with the SentencePiece model at ``model_path``, without BOS or EOS tokens.

    Each task splits its texts into words with boundary markers, sorts the distinct words into a trie and traverses
    it depth-first, so Viterbi forward scores are computed once per prefix. For both Unigram and BPE models the ids
    match the sentencepiece library, including byte fallback; user-defined symbols get no precedence over other
    pieces. No shuffle is needed. ``round_trip`` also adds the ``decode_pieces`` column in the same pass.

    A null or empty text has no ids. Rows are encoded independently and never truncated.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, model_path)

    @arrow_udf("ids array<int>, decoded string")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_lattice_tokenizer(tokenizer_bc.value[1]).encoder()
        decode = make_piece_decoder(tokenizer_bc.value[1])
        for texts in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch, WINDOW_BYTES * 7 // 8)
        ):
            ids, lengths = encoder.ids(texts)
            id_lists = as_lists(ids, lengths_to_offsets(lengths))
            decoded = (
                decode(id_lists) if round_trip else pa.nulls(len(id_lists), pa.string())
            )
            yield pa.StructArray.from_arrays([id_lists, decoded], ["ids", "decoded"])

    result = encode_batches(text_or_empty())
    return documents.withColumns(
        {name: result[name] for name in (["ids", "decoded"] if round_trip else ["ids"])}
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``: the text decoded from each row's ``ids``.

    The result is the original text after the model's normalisation. The word boundary marker U+2581 decodes to a
    space, as in every SentencePiece model. Null ids give an empty string; out-of-vocabulary ids count as unknown.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_piece_decoder(tokenizer_bc.value[1]), batches)

    return encoded.withColumn("decoded", decode_batches("ids"))
