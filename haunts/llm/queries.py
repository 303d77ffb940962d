"""Corpus operators with their production settings. Each query takes a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, lit, sha2, size

from haunts.llm import jaccard, line_dedup, packing, quality, sentence_pieces
from haunts.llm.frames import filter_documents_by_id, text_or_empty
from haunts.llm.lm_scoring import cross_entropy_difference
from haunts.llm.neighbours import VectorIndex
from haunts.llm.token_counts import count_tokens
from haunts.llm.tokenizer_files import tokenizer_path
from haunts.llm.toxicity import ToxicityModel

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_LENGTH = 1024
END_ID = 2
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_clusters(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def fit_toxicity(documents: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on ``documents``, excluding the held-out labels."""
    return ToxicityModel.fit(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = fit_toxicity(documents, folder).score(documents)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.chunk_documents(
        documents, tokenizer_path(TOKENIZER), CONTEXT_LENGTH, END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_LENGTH
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of duplicate lines removed from each document and a hash of the remaining text."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and quality result. ``base_failed`` flags short or repetitive texts."""
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_share"]))
    return quality.apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-entropy difference, using documents labelled high quality as the target."""
    documents = read_table(spark, folder, "documents")
    high_quality_labels = read_table(spark, folder, "labels").filter(
        col("quality") == 1
    )
    return cross_entropy_difference(
        documents, filter_documents_by_id(documents, high_quality_labels)
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    documents = read_table(spark, folder, "documents")
    return sentence_pieces.encode_pieces(
        documents, tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
