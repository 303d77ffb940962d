"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from haunts.llm.frames import sample_by_hash, select_texts_with_id, text_or_empty
from haunts.llm.kernels.batches import as_lists
from haunts.llm.kernels.shingles import shingle_set
from haunts.llm.kernels.toxic_features import (
    FEATURES,
    NUM_FOLDS,
    Lexicon,
    count_terms,
    extract_dense_features,
)
from haunts.llm.kernels.words import iter_word_batches
from haunts.plans.ordering import top_k
from haunts.plans.scratch import materialize

_CALIBRATION_FOLDS = 3
_ROWS_PER_TRAINING_TASK = 5_000
_FEATURES = "_toxic_features"
_MARGINS = "_toxic_margins"
_ODDS = "_toxic_odds"
_VOTE = "_toxic_vote"
_WORKING_COLUMNS = (_FEATURES, _MARGINS, _ODDS, _VOTE)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a calibrated GBT classifier. If ``stages`` is None, every text scores ``base_rate``."""

    lexicon: Lexicon | None
    stages: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        lexicon_size: int = 1_000,
        trees: int = 20,
    ) -> ToxicityModel:
        """Train on up to ``max_training_rows`` rows of ``labels`` (``doc_id, toxic``), sampled by a hash of the id.

        The lexicon holds the ``lexicon_size`` words and stems most predictive of toxicity, in any language. Each
        text is hashed to a fold and featurised with the out-of-fold lexicon, so training features resemble those
        of unseen texts. Some folds are held out from tree training and used for calibration.

        Null labels are skipped, and a document with multiple labels is toxic if any of them is. With only one
        class, the model scores every text with the label mean; with no labels, it scores 0.
        """
        sample = materialize(
            _build_training_sample(documents, labels, max_training_rows)
        )
        counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, label, count in sample.groupBy("fold", "label").count().collect():
            counts[fold, label] = count
        base_rate = float(counts[:, 1].sum() / max(counts.sum(), 1))
        if base_rate in (0, 1):
            return cls(None, None, base_rate)

        lexicon = _learn_lexicon(sample, base_rate, lexicon_size)
        features_df = sample.select(
            "doc_id", "fold", "label", _feature_vector(lexicon).alias(_FEATURES)
        )
        num_partitions = int(counts.sum()) // _ROWS_PER_TRAINING_TASK + 1
        train_df = calibration_df = materialize(
            features_df.repartition(num_partitions).sortWithinPartitions("doc_id")
        )
        if all(
            split_counts.sum(axis=0).all()
            for split_counts in np.split(counts, [_CALIBRATION_FOLDS])
        ):
            is_holdout = col("fold") < _CALIBRATION_FOLDS
            train_df, calibration_df = train_df.filter(~is_holdout), train_df.filter(
                is_holdout
            )

        gbt = GBTClassifier(
            featuresCol=_FEATURES,
            predictionCol=_VOTE,
            maxIter=trees,
            maxDepth=3,
            seed=0,
        )
        gbt.setParams(stepSize=0.2, maxBins=128, minInstancesPerNode=2)
        gbt_model = (
            gbt.setRawPredictionCol(_MARGINS).setProbabilityCol(_ODDS).fit(train_df)
        )
        calibrator = IsotonicRegression(
            featuresCol=_ODDS, featureIndex=1, predictionCol="score"
        )
        return cls(
            lexicon,
            PipelineModel(
                [gbt_model, calibrator.fit(gbt_model.transform(calibration_df))]
            ),
            base_rate,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability (0 to 1) that the text is toxic. It depends only on the row's full text.

        A null text is scored as an empty one, whose features are all 0. No shuffle is needed.
        """
        documents = documents.drop("score", *_WORKING_COLUMNS)
        if self.stages is None:
            return documents.withColumn("score", lit(self.base_rate))
        return self.stages.transform(
            documents.withColumn(_FEATURES, _feature_vector(self.lexicon))
        ).drop(*_WORKING_COLUMNS)


def _fold_id() -> Column:
    return pmod(xxhash64(text_or_empty()), lit(NUM_FOLDS))


def _feature_vector(lexicon: Lexicon) -> Column:
    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, folds in batches:
            for rows, words in iter_word_batches(texts):
                matrix = extract_dense_features(words, folds[rows].to_numpy(), lexicon)
                yield as_lists(
                    matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES)
                )

    return array_to_vector(extract_features(text_or_empty(), _fold_id()))


def _build_training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a ``doc_id, text, label, fold`` sample, deduplicated by minimum shingle hash within each label.

    Otherwise, duplicates and near-duplicates of one toxic text would add all its rare words to the lexicon.
    """

    @arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py().encode(), 5)[:1].sum() for text in texts],
            pa.int64(),
        )

    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        bool_or(col("toxic").cast("boolean")).cast("long").alias("label")
    )
    labelled = select_texts_with_id(documents).join(
        broadcast(sample_by_hash(doc_labels, "doc_id", max_rows)), "doc_id"
    )
    deduplicated = top_k(
        labelled.withColumn("family", min_shingle_hash("text")),
        ["family", "label"],
        ["doc_id"],
        1,
    )
    return deduplicated.select("doc_id", "text", "label", _fold_id().alias("fold"))


def _learn_lexicon(sample: DataFrame, base_rate: float, lexicon_size: int) -> Lexicon:
    """Build the lexicon, ranking terms by the log-likelihood ratio of their toxic rate against ``base_rate``."""
    counts = sample.mapInArrow(
        count_terms, "term string, fold long, label long, count long"
    )
    n_toxic, n_texts = col("toxic"), col("texts")

    def sum_out_of_fold(fold: int) -> Column:
        count = when(col("fold") != fold, col("count"))
        return struct(
            F.sum(count * col("label")).alias("toxic"), F.sum(count).alias("texts")
        )

    by_term = counts.groupBy("term").agg(
        array(*map(sum_out_of_fold, range(NUM_FOLDS))).alias("folds")
    )
    by_fold = by_term.select("term", posexplode("folds").alias("fold", "seen")).select(
        "term", "fold", "seen.*"
    )
    non_toxic_llr = coalesce(
        (n_texts - n_toxic) * log((1 - n_toxic / n_texts) / (1 - base_rate)), lit(0)
    )
    llr = n_toxic * log(n_toxic / n_texts / base_rate) + non_toxic_llr
    candidates = by_fold.filter(
        (n_toxic >= 2) & (n_toxic >= n_texts * (1 + base_rate) / 2)
    ).withColumn("evidence", llr)
    entries = top_k(
        candidates, ["fold"], [desc("evidence"), "term"], lexicon_size
    ).toArrow()

    terms = entries["term"].combine_chunks().dictionary_encode()
    weights = np.zeros((len(terms.dictionary), NUM_FOLDS))
    weights[terms.indices.to_numpy(), entries["fold"].to_numpy()] = entries[
        "evidence"
    ].to_numpy()
    return Lexicon(terms.dictionary, weights)
