"""Matrix factorisation model that predicts with the dot product of user and venue factor vectors."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from haunts.functions.scores import sum_columns
from haunts.models.splits import SEED
from haunts.operators.interactions import PAIR_KEY
from haunts.plans.joins import lookup_join
from haunts.plans.locality import propagate_locality_labels
from haunts.plans.ordering import assign_balanced_partitions
from haunts.plans.pair_parts import PartitionedPairs
from haunts.plans.scratch import materialize
from haunts.session import empty_table, get_shuffle_partitions
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder

FACTORS_SCHEMA = "kind string, id bigint, features array<float>"

_SETTINGS_SCHEMA = "generation long, rank int, max_iter int, reg_param double, seed long, implicit boolean, alpha double"

# Each iteration shuffles a factor vector to every block that holds one of its pairs. To limit that cost, block size grows
# once the target block count is reached, and above the base limit related users and venues are co-located in one block.
_PAIRS_PER_BLOCK = 25_000
_PAIRS_PER_LARGE_BLOCK = 4_000_000
_ENOUGH_BLOCKS = 12
_ENOUGH_BLOCKS_FOR_MANY_CORES = 24
_BASE_BLOCK_LIMIT = 8

# MLlib cleans up shuffle files at each checkpoint. Their size grows with the rank, so higher ranks checkpoint more often.
_FACTORS_PER_CHECKPOINT = 100
_MAX_ITERATIONS_PER_CHECKPOINT = 10

_INDEX_BUCKETS = 4096
_INDEX_LIMIT = 2**31


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for alternating least squares (ALS).

    An explicit-feedback model has non-negative factors. An ``implicit`` model treats visited venues as preferred,
    with a confidence of ``1 + alpha * rating``, and its factors may be negative.
    """

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = SEED
    implicit: bool = False
    alpha: float = 1.0

    def estimator(self, spark: SparkSession, num_pairs: int) -> ALS:
        """Build an MLlib ALS estimator sized for ``num_pairs`` rows of ``with_indexes`` output."""
        num_blocks = choose_num_blocks(spark, num_pairs)
        return ALS(
            userCol="user",
            itemCol="venue",
            rank=self.rank,
            maxIter=self.max_iter,
            regParam=self.reg_param,
            seed=self.seed,
            implicitPrefs=self.implicit,
            alpha=self.alpha,
            nonnegative=not self.implicit,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            checkpointInterval=min(
                max(_FACTORS_PER_CHECKPOINT // self.rank, 1),
                _MAX_ITERATIONS_PER_CHECKPOINT,
            ),
            coldStartStrategy="drop",
        )


@dataclass(frozen=True)
class FactorModel:
    """ALS factors by original 64-bit id: ``users`` holds ``user_id, features`` and ``venues`` holds ``venue_id, features``."""

    users: DataFrame
    venues: DataFrame
    settings: ALSSettings

    @classmethod
    def fit(
        cls, pairs: DataFrame, settings: ALSSettings = ALSSettings()
    ) -> FactorModel:
        """Fit factors to distinct ``user_id, venue_id, rating`` rows without nulls."""
        return cls.fit_stored(materialize(pairs.select(*PAIR_KEY, "rating")), settings)

    @classmethod
    def fit_stored(
        cls, pairs: DataFrame, settings: ALSSettings = ALSSettings()
    ) -> FactorModel:
        """Like ``fit``, but skip the copy because ``pairs`` is already materialised."""
        pairs = pairs.select(*PAIR_KEY, "rating")
        num_pairs = pairs.count()
        if not num_pairs:
            return cls._from_table(
                empty_table(pairs.sparkSession, FACTORS_SCHEMA), settings
            )

        id_index = materialize(
            build_id_index(
                pairs, blocks=choose_num_blocks(pairs.sparkSession, num_pairs)
            )
        )
        als_model = settings.estimator(pairs.sparkSession, num_pairs).fit(
            materialize(with_indexes(pairs, id_index))
        )
        factors = _union_factors(
            als_model.userFactors, als_model.itemFactors
        ).withColumnRenamed("id", "index")
        return cls._from_table(
            materialize(id_index.join(factors, ["index", "kind"]).drop("index")),
            settings,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load the active model from ``folder``."""
        slot = _get_active_slot(spark, folder)
        return cls._from_table(slot.factors.read(), slot.settings)

    def save(self, folder: str, overwrite: bool = False) -> None:
        """Save this as the active model in ``folder``. Replacing an existing model requires ``overwrite``.

        A folder has two slots. The model is written to the standby slot and becomes active on the final write,
        so a failed save leaves the previous model active, and jobs that have already loaded it can finish.
        """
        spark = self.users.sparkSession
        standby, active = _get_slots(spark, folder)
        if active.generation and not overwrite:
            raise FileExistsError(
                f"{folder} already holds a model; pass overwrite=True to replace it"
            )
        standby.factors.publish(self.table())
        metadata = {"generation": active.generation + 1, **asdict(self.settings)}
        metadata_df = spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in metadata.items())
        )
        metadata_df.write.json(_settings_folder(standby.factors).path)

    def table(self) -> DataFrame:
        """Return all factors as ``kind, id, features``."""
        return _union_factors(self.users, self.venues)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if the model has no factors for the user or the venue."""
        with_factors = lookup_join(
            pairs, self.users.toDF("user_id", "taste"), "user_id", "left"
        )
        with_factors = lookup_join(
            with_factors, self.venues.toDF("venue_id", "appeal"), "venue_id", "left"
        )
        return with_factors.select(*pairs.columns, self._prediction())

    def predict_in_blocks(self, pairs: DataFrame) -> DataFrame:
        """Like ``predict``, but optimised for materialised ``pairs`` with many rows per user.

        The pairs are shuffled once, and each factor vector is sent once per block that needs it, not once per pair.
        """
        blocks = PartitionedPairs.deal(
            pairs,
            "venue_id",
            "user_id",
            choose_num_blocks(pairs.sparkSession, pairs.count()),
        )
        with_factors = blocks.join(
            self.users.toDF("user_id", "taste"), self.venues.toDF("venue_id", "appeal")
        )
        return with_factors.select(*pairs.columns, self._prediction())

    def _prediction(self) -> Column:
        dot_product = sum_columns(
            [col("taste")[i] * col("appeal")[i] for i in range(self.settings.rank)]
        )
        return dot_product.cast("float").alias("prediction")

    @classmethod
    def _from_table(cls, factors: DataFrame, settings: ALSSettings) -> FactorModel:
        return cls(
            _select_by_kind(factors, "user", "features"),
            _select_by_kind(factors, "venue", "features"),
            settings,
        )


class _ModelSlot(NamedTuple):
    """A model storage slot. ``generation`` increments with each save, and is 0 if the slot has no complete model."""

    factors: Dataset
    generation: int = 0
    settings: ALSSettings | None = None


def get_active_factors(spark: SparkSession, folder: str) -> Dataset:
    """Return the factor table of the active model in ``folder``."""
    return _get_active_slot(spark, folder).factors


def with_indexes(pairs: DataFrame, id_index: DataFrame) -> DataFrame:
    """Replace each pair's ids with their ``user`` and ``venue`` indexes from ``build_id_index``."""
    for kind in ("user", "venue"):
        pairs = lookup_join(
            pairs,
            _select_by_kind(id_index, kind, col("index").alias(kind)),
            f"{kind}_id",
        ).drop(f"{kind}_id")
    return pairs


def choose_num_blocks(spark: SparkSession, num_pairs: int) -> int:
    """Return the number of ALS blocks to use for both users and venues, given ``num_pairs`` pairs.

    More than one block per core only adds factor replication, so extra blocks are used only to fit each in memory.
    """
    parallelism = min(
        max(spark.sparkContext.defaultParallelism, _ENOUGH_BLOCKS),
        _ENOUGH_BLOCKS_FOR_MANY_CORES,
    )
    max_blocks = parallelism * math.ceil(
        num_pairs / (parallelism * _PAIRS_PER_LARGE_BLOCK)
    )
    return max(
        min(
            math.ceil(num_pairs / _PAIRS_PER_BLOCK),
            max_blocks,
            get_shuffle_partitions(spark),
        ),
        2,
    )


def build_id_index(pairs: DataFrame, stride: int = 1, blocks: int = 1) -> DataFrame:
    """Return ``kind, id, index``, mapping each id to the 32-bit index MLlib requires, a multiple of ``stride``.

    Ids are numbered within buckets and the buckets are interleaved, so the mapping is deterministic. MLlib assigns
    blocks by index modulo ``blocks``, so with many blocks, ids that share a locality label get the same remainder.
    """
    if blocks <= _BASE_BLOCK_LIMIT:
        id_structs = (
            struct(lit(kind).alias("kind"), col(f"{kind}_id").alias("id"))
            for kind in ("user", "venue")
        )
        ids = (
            pairs.select(inline(array(*id_structs)))
            .distinct()
            .withColumn("part", lit(0))
        )
        num_partitions = 1
    else:
        users, venues = propagate_locality_labels(pairs, blocks)
        nodes = users.select(lit("user"), "*").union(venues.select(lit("venue"), "*"))
        nodes = materialize(nodes.toDF("kind", "id", "label", "pairs"))
        ids = assign_balanced_partitions(
            nodes, ["label", xxhash64("id"), "kind", "id"], "pairs", blocks
        )
        num_partitions = blocks
    buckets_per_partition = max(_INDEX_BUCKETS // num_partitions, 1)
    bucket = pmod(xxhash64("id"), lit(buckets_per_partition)) * num_partitions + col(
        "part"
    )
    numbered = ids.withColumn(
        "place", row_number().over(Window.partitionBy("kind", bucket).orderBy("id"))
    )
    index = (
        (col("place").cast("long") - 1) * buckets_per_partition * num_partitions
        + bucket
    ) * stride
    checked_index = when(index + stride <= _INDEX_LIMIT, index).otherwise(
        raise_error("Too many ids for one factor model")
    )
    return numbered.select("kind", "id", checked_index.cast("int").alias("index"))


def _get_slots(spark: SparkSession, folder: str) -> list[_ModelSlot]:
    """Return the standby slot followed by the active slot."""

    def read_slot(name: str) -> _ModelSlot:
        factors = Dataset(Folder(spark, folder) / name, FACTORS_SCHEMA, ["kind", "id"])
        if not _settings_folder(factors).is_complete():
            return _ModelSlot(factors)
        generation, *settings = (
            spark.read.schema(_SETTINGS_SCHEMA)
            .json(_settings_folder(factors).path)
            .first()
        )
        return _ModelSlot(factors, generation, ALSSettings(*settings))

    return sorted(
        map(read_slot, ("factors_a", "factors_b")), key=lambda slot: slot.generation
    )


def _get_active_slot(spark: SparkSession, folder: str) -> _ModelSlot:
    active = _get_slots(spark, folder)[-1]
    if not active.generation:
        raise FileNotFoundError(f"There is no complete model in {folder}")
    return active


def _settings_folder(factors: Dataset) -> Folder:
    """Return the settings folder inside the factor table. It is written last, so a partially saved model has none."""
    return factors.folder / "_model" / "settings"


def _select_by_kind(df: DataFrame, kind: str, value_col: Column | str) -> DataFrame:
    return df.filter(col("kind") == kind).select(
        col("id").alias(f"{kind}_id"), value_col
    )


def _union_factors(users: DataFrame, venues: DataFrame) -> DataFrame:
    factors = users.select(lit("user"), "*").union(venues.select(lit("venue"), "*"))
    return factors.toDF("kind", "id", "features")
