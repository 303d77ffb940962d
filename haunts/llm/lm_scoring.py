"""Document scoring by cross-entropy difference between a target and a background language model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from haunts.llm.frames import text_or_empty
from haunts.llm.kernels import bigrams
from haunts.plans.joins import union_by_name
from haunts.plans.ordering import nth_largest
from haunts.plans.scratch import materialize

TOKENS_PER_BLOCK = 1_000_000
_MIN_SHARDS = 16


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    vocabulary_size: int | None = None,
    prior: float = 500.0,
) -> DataFrame:
    """Return ``doc_id, n_tokens, background_loss, target_loss, score``. Lower scores are closer to ``target``.

    Two word-bigram models are trained, one on every ``text`` in ``target`` and one on all ``documents``. They share
    a vocabulary (all words that occur at least twice in the target) and the same smoothing: each context gets
    ``prior`` pseudocounts, distributed according to the add-one unigram model. The larger corpus's counts are scaled
    down to the size of the smaller, so that neither model has a sharper distribution. Losses are in bits per token,
    including an end-of-text token, and ``score`` is the target loss minus the background loss. For coarser models,
    set ``vocabulary_size`` to keep only that many of the most frequent words, with ties broken lexicographically.

    Texts are hashed into two folds, and each is scored with the counts from the other fold. This prevents a text's
    own counts from leaking into its score and gives identical texts the same score. Every row is scored; null or
    empty text is scored as a single end token. If the target is empty, every word is out of vocabulary.

    The vocabulary and the models stay distributed. Each block of documents sends its distinct words, and then its
    distinct bigrams, to their shards, which aggregate the counts and return the totals. This limits skew: even the
    most frequent word or bigram produces at most one entry per block and fold.
    """
    if (vocabulary_size or 0) < 0 or prior <= 0:
        raise ValueError(
            "The size of the vocabulary cannot be negative, and the prior must be positive"
        )
    target = target.select(text_or_empty().alias("text"))
    vocabulary_cutoff = (
        None
        if vocabulary_size is None
        else _find_vocabulary_cutoff(target, vocabulary_size)
    )
    encoded = materialize(_encode(documents, target, TOKENS_PER_BLOCK))
    shards = max(
        _MIN_SHARDS,
        math.ceil((encoded.agg(F.sum("size")).first()[0] or 0) / TOKENS_PER_BLOCK),
    )
    words = materialize(_assign_word_ids(encoded, shards, vocabulary_cutoff))
    totals = _sum_shard_totals(words)

    blocks = union_by_name(
        encoded.drop("size", "spellings", "counts"), words.drop("totals")
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda rows: bigrams.count_block_bigrams(rows, shards),
        "block long, is_target boolean, shard long, contexts binary, words binary, counts binary",
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        bigrams.answer_tallies, "block long, shard long, pairs binary"
    )

    def compute_losses(rows: pa.Table, bigram_counts: pa.Table) -> pa.Table:
        return (
            bigrams.score_block(rows, bigram_counts, totals, prior, shards)
            if len(bigram_counts)
            else pa.table({})
        )

    losses = blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        compute_losses,
        "doc_id long, n_tokens long, background_loss double, target_loss double",
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _find_vocabulary_cutoff(target: DataFrame, size: int) -> tuple[int, bytes] | None:
    """Return ``(count, word)`` for the first word after the ``size`` most frequent, or None if there is none."""
    counts = target.mapInArrow(bigrams.count_words, "word string, count long")
    words = materialize(
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= 2)
    )
    cutoff_count = nth_largest(words, "count", size + 1)
    if cutoff_count is None:
        return None
    tied_words = (
        words.filter(col("count") == cutoff_count)
        .select(col("word").cast("binary"))
        .orderBy("word")
    )
    return cutoff_count, bytes(
        tied_words.offset(size - words.filter(col("count") > cutoff_count).count())
        .first()
        .word
    )


def _encode(documents: DataFrame, target: DataFrame, size: int) -> DataFrame:
    """Encode both corpora into blocks of about ``size`` tokens, with one row per block."""

    def encode_blocks(texts: DataFrame, is_target: bool) -> DataFrame:
        doc_id = (
            (lit(None) if is_target else col("doc_id")).cast("long").alias("doc_id")
        )
        texts_with_fold = texts.select(
            doc_id, text_or_empty().alias("text")
        ).withColumn("fold", crc32("text") % 2)
        return texts_with_fold.mapInArrow(
            lambda batches: bigrams.encode(batches, size),
            "size long, doc_ids array<long>, folds binary, lengths binary, tokens binary, counts binary, "
            "spellings binary",
        ).withColumn("is_target", lit(is_target))

    return union_by_name(
        encode_blocks(documents, False), encode_blocks(target, True)
    ).withColumn("block", monotonically_increasing_id())


def _assign_word_ids(
    encoded: DataFrame, shards: int, vocabulary_cutoff: tuple[int, bytes] | None
) -> DataFrame:
    """Return the vocabulary ids and counts of each block's words, per shard."""
    partial_counts = encoded.select(
        "block", "is_target", "spellings", "counts"
    ).mapInArrow(
        lambda batches: bigrams.tally_words(batches, shards),
        "block long, is_target boolean, shard long, places binary, spellings binary, counts binary",
    )
    return partial_counts.groupBy("shard").applyInArrow(
        lambda rows: bigrams.lookup_words(rows, shards, vocabulary_cutoff),
        "block long, shard long, places binary, numbers binary, unigrams binary, totals array<long>",
    )


def _sum_shard_totals(words: DataFrame) -> np.ndarray:
    """Sum the totals across shards. Only nine values are collected, regardless of vocabulary size."""
    sums = words.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(sums)], np.int64)
