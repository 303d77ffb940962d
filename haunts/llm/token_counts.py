"""Count tokens without materialising a document's token ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from haunts.llm.frames import text_or_empty
from haunts.llm.kernels.vocabularies import load_tokenizer
from haunts.llm.tokenizer_files import broadcast_tokenizer


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: each text's UTF-8 size and its token count using ``tokenizer_file``.

    A ``.json`` file is loaded with tokenizers and a ``.model`` file with sentencepiece. The count matches that
    library's result for the whole text, without BOS or EOS tokens. Texts are split at boundaries that no token
    crosses, and the segments are encoded in batches of equal byte size, so a very long text needs no more memory
    than many short ones. The Arrow UDF returns only counts, and no shuffle is needed.

    A null or empty text has 0 bytes and 0 tokens. Rows are counted independently, including duplicates.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_tokenizer(*tokenizer_bc.value).counter()
        for texts in batches:
            yield pa.array(counter.sums(texts))

    return documents.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_batch_tokens(text_or_empty()),
        }
    )
