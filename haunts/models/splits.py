"""Hash-based train/test splits and folds for rated pairs, independent of input partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

SEED = 42
TEST_SHARE = 0.2

_HASH_BUCKETS = 2**32


def train_test_split(
    pairs: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share``, otherwise 'train'."""
    is_test = _hash_bucket("split", seed, _HASH_BUCKETS) < test_share * _HASH_BUCKETS
    return pairs.withColumn("split", when(is_test, "test").otherwise("train"))


def with_folds(pairs: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, independently of ``train_test_split``."""
    return pairs.withColumn("fold", _hash_bucket("fold", seed, num_folds).cast("int"))


def _hash_bucket(salt: str, seed: int, num_buckets: int) -> Column:
    return pmod(
        xxhash64(lit(f"{salt} {seed}"), "user_id", "venue_id"), lit(num_buckets)
    )
