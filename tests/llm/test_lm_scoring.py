"""Tests for cross-entropy difference scoring against pure-Python reference bigram models."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from haunts.llm import lm_scoring, queries
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_prose,
    read_labels,
    with_conflicting_columns,
)


def brute_force(texts, target, vocab_size, prior):
    def tokenize(text):
        return [word.rstrip(".,;:") for word in (text or "").split()]

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    def get_bigrams(text):
        return list(
            pairwise([0, *(word if word in vocab else 1 for word in tokenize(text)), 0])
        )

    def get_fold_size(corpus, fold):
        return 1 + sum(
            len(get_bigrams(text)) for text in corpus if get_fold(text) == fold
        )

    def compute_losses(corpus):
        bigrams = Counter(
            (get_fold(text), *bigram) for text in corpus for bigram in get_bigrams(text)
        )
        unigrams = Counter(
            (get_fold(text), word) for text in corpus for _, word in get_bigrams(text)
        )
        scales = [
            min(get_fold_size(texts, n), get_fold_size(target, n))
            / get_fold_size(corpus, n)
            for n in (0, 1)
        ]
        totals = [scales[n] * (get_fold_size(corpus, n) - 1) for n in (0, 1)]

        def compute_token_loss(fold, context, word):
            unigram_prob = (scales[fold] * unigrams[fold, word] + 1) / (
                totals[fold] + len(vocab) + 2
            )
            bigram_count = scales[fold] * bigrams[fold, context, word]
            context_count = scales[fold] * unigrams[fold, context]
            return -math.log2(
                (bigram_count + prior * unigram_prob) / (context_count + prior)
            )

        train_folds = [1 - get_fold(text) for text in texts]
        return [
            np.mean([compute_token_loss(fold, *bigram) for bigram in get_bigrams(text)])
            for fold, text in zip(train_folds, texts)
        ]

    word_counts = Counter(word for text in target for word in tokenize(text))
    vocab = set(
        sorted(
            (word for word in word_counts if word_counts[word] >= 2),
            key=lambda word: (-word_counts[word], word),
        )[:vocab_size]
    )
    return list(
        zip(
            [len(get_bigrams(text)) for text in texts],
            compute_losses(texts),
            compute_losses(target),
        )
    )


@pytest.mark.parametrize(
    "target",
    [[None, *(generate_prose(n, 300) for n in range(30, 60))], []],
    ids=["prose", "empty"],
)
def test_losses_match_brute_force(spark, monkeypatch, target):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 700)
    texts = [
        None,
        "",
        " \n",
        "?! -",
        "Same. same",
        "Same. same",
        "the " * 500,
        generate_prose(99, 5000),
    ]
    texts += [generate_prose(n, 10 * n) for n in range(40)]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "score", "fold", "block"
    )
    actual = collect_by_id(
        lm_scoring.cross_entropy_difference(
            documents, make_corpus(spark, target), 900, prior=20
        )
    )
    for doc_id, (n_tokens, background_loss, target_loss) in enumerate(
        brute_force(texts, target, 900, 20)
    ):
        assert actual[doc_id][1:] == pytest.approx(
            (n_tokens, background_loss, target_loss, target_loss - background_loss)
        )


def test_vocabulary_includes_all_target_words_seen_at_least_twice(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 20_000)
    # A synthetic vocabulary too large for 16-bit word IDs.
    lines = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, 70_000, 1000)
    ]
    target = [*lines, *(f"{line} once{n} ... é" for n, line in enumerate(lines))]
    texts = [
        None,
        "once1 never ... é",
        *lines[::2],
        *(" ".join(line.split()[::-1]) for line in lines[::7]),
    ]
    actual = collect_by_id(
        lm_scoring.cross_entropy_difference(
            make_corpus(spark, texts), make_corpus(spark, target)
        )
    )
    for doc_id, (n_tokens, background_loss, target_loss) in enumerate(
        brute_force(texts, target, None, 500)
    ):
        assert actual[doc_id][1:] == pytest.approx(
            (n_tokens, background_loss, target_loss, target_loss - background_loss)
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    documents = make_corpus(spark, {1: "a b", None: "a b"})
    rows = lm_scoring.cross_entropy_difference(
        documents.union(documents), documents
    ).collect()
    assert len(rows) == 4 and len({row.score for row in rows}) == 1
    assert (
        lm_scoring.cross_entropy_difference(make_corpus(spark, []), documents).collect()
        == []
    )


def test_query_ranks_high_quality_documents_first(spark, medium_folder):
    scored = collect_by_id(queries.target_likeness(spark, medium_folder))
    labels = read_labels(medium_folder, "quality")
    high_quality_scores, low_quality_scores = (
        [scored[n].score for n, label in labels.items() if label == quality]
        for quality in (1, 0)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.7
