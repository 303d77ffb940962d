"""Equivalence classes of members with identical feature sets, so that one member can represent each class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, lit, xxhash64

from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize


def find_equivalence_classes(
    features: DataFrame, member_col: str, class_col: str
) -> DataFrame:
    """Return each member with its class ID in ``class_col``: the smallest member with the same features.

    ``features`` must have distinct rows; the columns other than ``member_col`` define a feature. Each member's
    features are hashed into a 128-bit fingerprint, so they are never collected in one place.
    """
    feature_cols = [column for column in features.columns if column != member_col]
    hashes = [bit_xor(xxhash64(lit(seed), *feature_cols)) for seed in range(2)]
    fingerprints = features.groupBy(member_col).agg(array(*hashes).alias("fingerprint"))
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min(member_col).alias(class_col)
    )
    return materialize(
        lookup_join(fingerprints, classes, "fingerprint").drop("fingerprint")
    )


def get_class_features(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Reduce per-member ``features`` to one set of rows per class from ``find_equivalence_classes``."""
    member_col, class_col = classes.columns
    representatives = classes.filter(col(member_col) == col(class_col)).select(
        member_col
    )
    return lookup_join(features, representatives, member_col, "semi").withColumnRenamed(
        member_col, class_col
    )
