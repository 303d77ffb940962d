"""Pipeline that filters and deduplicates raw documents and packs them into training sequences.

Each stage takes a session, the previous stage's output, and the source table directory. All stages except the last
preserve their input columns. Null and empty texts fail the quality rules; any stage that still receives one treats
it as empty. Empty input produces empty output, and identical rows are kept or dropped together.

Stages that process text in Python lower the session's Arrow batch size limit to ``BATCH_BYTES``. The setting is not
restored, because the result is evaluated lazily after the stage returns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from haunts.llm import jaccard, line_dedup, packing, quality, queries
from haunts.llm.frames import quoted
from haunts.llm.tokenizer_files import tokenizer_path
from haunts.plans.scratch import LoopState

# The JVM and the Python worker hold several off-heap copies of each batch, and both retain their buffers.
BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return _filter_documents(docs, quality.apply_rules, col("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop all documents it classifies as toxic."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return _filter_documents(
        docs,
        queries.fit_toxicity(docs, sf_dir).score,
        col("score") < queries.TOXICITY_THRESHOLD,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many documents. A document with no remaining lines is kept with empty text."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    deduped = line_dedup.deduplicate_lines(_wrap_rows(docs))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, returning each chunk's token ids and position in a training sequence."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    chunks = packing.chunk_documents(
        docs, tokenizer_path(queries.TOKENIZER), queries.CONTEXT_LENGTH, queries.END_ID
    )
    return packing.pack_pieces(chunks, queries.CONTEXT_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``<sf_dir>/documents.parquet``.

    Each result is written as Parquet to the shared checkpoint folder and read back, and replaces the one before.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance_by(partial(stage, spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects the input columns from being overwritten."""
    return docs.select(
        "doc_id", "text", struct(*map(quoted, docs.columns)).alias("row")
    )


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    return score_fn(_wrap_rows(docs)).filter(condition).select("row.*")
