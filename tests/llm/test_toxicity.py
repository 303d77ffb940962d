"""Test toxicity model accuracy on held-out data. The insults and obfuscated words are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from haunts.llm import queries
from haunts.llm.kernels.toxic_features import (
    FEATURES,
    NUM_FOLDS,
    Lexicon,
    extract_dense_features,
)
from haunts.llm.kernels.words import WordBatch
from haunts.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    read_labels,
    with_conflicting_columns,
)
from tests.support import physical_plan

SLURS = ["grxblat", "snorfwit", "qwomp", "yrrch"]


def text(seed, is_toxic):
    rng = random.Random(seed)
    return " ".join(
        [generate_prose(seed, rng.randint(30, 200)), *rng.sample(SLURS, 2 * is_toxic)]
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    documents = make_corpus(
        spark, [*(text(*label) for label in labels), None, "unlabelled"]
    )
    edge_case_labels = [(400, 0), (401, None), (None, 1), (999, 1), (5, 1)]
    return ToxicityModel.fit(
        with_conflicting_columns(documents, "label", "fold"),
        create_labels_df(spark, labels + edge_case_labels),
        trees=5,
    )


def test_learns_new_slurs_and_detects_them_at_end_of_text(spark, model):
    actual = collect_by_id(
        model.score(make_corpus(spark, {n: text(n, n % 2) for n in range(1000, 1100)}))
    )
    assert all((row.score >= 0.3) == doc_id % 2 for doc_id, row in actual.items())


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    scored = model.score(
        with_conflicting_columns(
            make_corpus(spark, texts * 2),
            "score",
            "features",
            "prediction",
            "_toxic_odds",
        )
    )
    actual = collect_by_id(scored)
    assert all(
        0 <= actual[n].score == actual[n + len(texts)].score < 0.3
        for n in range(len(texts))
    )
    assert scored.columns == [
        "doc_id",
        "text",
        "features",
        "prediction",
        "odd.name",
        "score",
    ]
    assert model.score(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1), ([(0, 0), (1, 1)], 0.5)],
)
def test_falls_back_to_label_mean_with_too_few_labels(spark, labels, score):
    documents = make_corpus(spark, ["one text", "another one"])
    scored = ToxicityModel.fit(
        documents, create_labels_df(spark, labels), trees=2
    ).score(documents)
    assert [row.score for row in scored.collect()] == [score] * 2


def test_dense_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU are an 1d10t and a st*pid l0ser!", "you", "m.o.r.o.n a b c d e you", ""]
    )
    lexicon = Lexicon(
        pa.array(["and", " lose"]),
        np.array([[20.0] + [0] * (NUM_FOLDS - 1), [3.0] * NUM_FOLDS]),
    )
    matrix = extract_dense_features(WordBatch.of(texts), np.zeros(4, int), lexicon)
    first, _, third, empty = (dict(zip(FEATURES, row, strict=True)) for row in matrix)
    single_hit_features = [
        "word_strong_density",
        "stem_hit_density",
        "second_person_density",
        "outburst_share",
        "capital_word_share",
    ]
    assert [
        first[f"{prefix}insult_density"] for prefix in ("", "aimed_", "disguised_")
    ] == [3 / 8, 2 / 8, 2 / 8]
    assert [first[name] for name in single_hit_features] == [1 / 8] * len(
        single_hit_features
    )
    assert (
        first["disguised_word_share"],
        first["word_top_evidence"],
        first["stem_top_evidence"],
    ) == (3 / 8, 20, 3)
    assert (third["insult_density"], third["aimed_insult_density"]) == (1 / 7, 0)
    assert not any(empty.values())


def test_query_is_accurate_on_held_out_documents(spark, medium_folder):
    result = queries.toxicity_scores(spark, medium_folder)
    actual = collect_by_id(result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in actual.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual.values())
    labels = {
        n: label
        for n, label in read_labels(medium_folder, "toxic").items()
        if actual[n].held_out
    }
    assert np.mean([actual[n].predicted for n, label in labels.items() if label]) >= 0.7
    assert (
        np.mean([actual[n].predicted for n, label in labels.items() if not label])
        <= 0.05
    )
    assert "Exchange" not in physical_plan(result)
