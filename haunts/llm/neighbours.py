"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees.

Vector tables have the columns ``vec_id`` and ``embedding``; other columns are ignored. A row is excluded, both as a
query and as a candidate, if its id is null, or if its vector is null, zero, contains a null or non-finite value, or
does not have the most common dimension among the indexed vectors. Duplicate rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sha2,
    xxhash64,
)

from haunts.llm.frames import sample_by_hash, apply_build_probe_kernel
from haunts.llm.kernels.batches import as_lists, group_into_lists
from haunts.llm.kernels.forest import Forest, rerank_leaves, scan_all, extract_vectors
from haunts.plans.joins import repartition_for_fan_out
from haunts.plans.ordering import top_k
from haunts.plans.scratch import materialize
from haunts.session import empty_table

LEAF_ROWS = 128
# Adjacent leaves are searched together as a branch. A branch with more rows than this is split into parts.
BRANCH_ROWS = 8192

_MIN_SAMPLES_PER_LEAF = 8
_MAX_SAMPLE_VALUES = 8_000_000
_ROUTING_BATCH_SIZE = 256
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Index holding a forest's split ``planes`` and ``rows``: every valid vector with its ``leaves``, one per tree.

    The planes are broadcast as plain arrays so that executors can deserialize them without this library.
    """

    planes: Broadcast[tuple[np.ndarray, np.ndarray]]
    dimensions: int
    leaves_per_branch: int
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 4,
        sample_rows: int = 32_768,
        seed: int = 0,
    ) -> VectorIndex:
        """Index all ``vectors``. The planes are fitted on ``sample_rows`` vectors, capped at 8 million values."""
        vectors = _filter_valid_vectors(vectors)
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("embedding") == dimensions)
        sample = sample_by_hash(
            vectors, "vec_id", min(sample_rows, _MAX_SAMPLE_VALUES // dimensions)
        ).toArrow()
        max_leaves = max(
            1, min(2 * num_vectors // LEAF_ROWS, len(sample) // _MIN_SAMPLES_PER_LEAF)
        )
        points = extract_vectors(sample) if len(sample) else np.ones((1, dimensions))
        forest = Forest.grow(points, trees, max_leaves.bit_length() - 1, seed)
        planes = vectors.sparkSession.sparkContext.broadcast(
            (forest.normals, forest.offsets)
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = Forest(*planes.value).leaves(extract_vectors(batch))
                yield batch.append_column(
                    "leaves",
                    as_lists(leaves.ravel(), np.arange(len(batch) + 1) * trees),
                )

        schema = vectors.withColumn("leaves", lit(None).cast("array<long>")).schema
        num_branches = min(
            1 << (2 * num_vectors // BRANCH_ROWS).bit_length(), forest.width
        )
        return cls(
            planes,
            dimensions,
            forest.width // num_branches,
            materialize(vectors.mapInArrow(assign_leaves, schema)),
        )

    @property
    def forest(self) -> Forest:
        return Forest(*self.planes.value)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        recall: float = 0.97,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours.

        Each query probes the top ``probes`` leaves across the forest. The default is the number that ``probes_for``
        estimates is needed to reach ``recall``. Candidates are ranked by exact cosine similarity in double precision,
        with ties broken by the smaller id, and the row with the query's own id is excluded. A query always probes
        enough leaves to find ``k`` candidates.
        """
        queries = materialize(self._fitting(queries))
        leaves = self.rows.select(explode("leaves").alias("leaf"), "vec_id")
        leaf_sizes = np.zeros(self.forest.offsets.size, np.int64)
        for leaf, size in (
            leaves.groupBy("leaf").agg(count_distinct("vec_id")).collect()
        ):
            leaf_sizes[leaf] = size
        if not leaf_sizes.any() or queries.isEmpty():
            return empty_table(queries.sparkSession, _NEIGHBOURS_SCHEMA)

        num_parts = -(
            -leaf_sizes.reshape(-1, self.leaves_per_branch).sum(axis=1) // BRANCH_ROWS
        )
        parts_table = pa.table(
            {"branch": np.flatnonzero(num_parts), "parts": num_parts[num_parts > 0]}
        )
        part_counts = broadcast(queries.sparkSession.createDataFrame(parts_table))
        probe_side = self._route(
            queries, probes or self.probes_for(queries, k, recall), leaf_sizes, k
        ).join(part_counts, "branch")
        probe_side = probe_side.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        build_side = (
            self._residents(k)
            .join(part_counts, "branch")
            .withColumn("part", pmod(xxhash64("vec_id"), "parts"))
        )
        combined = build_side.withColumn("visiting", lit(False)).unionByName(
            probe_side.withColumn("visiting", lit(True))
        )
        return _rank_matches(
            apply_build_probe_kernel(
                combined,
                ["branch", "part"],
                partial(rerank_leaves, k=k),
                _MATCHES_SCHEMA,
            ),
            k,
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, trial_queries: int = 256
    ) -> int:
        """Estimate how many leaves a query must probe to reach the given ``recall`` at ``k``.

        The ground truth comes from a brute-force search for a sample of ``trial_queries`` queries.
        """
        sample = sample_by_hash(
            self._fitting(queries), "vec_id", trial_queries
        ).toArrow()
        if not len(sample):
            return 1
        ground_truth = _rank_matches(
            self.rows.drop("leaves").mapInArrow(
                partial(scan_all, queries=sample, k=k), _MATCHES_SCHEMA
            ),
            k,
        )
        neighbours = self.rows.join(broadcast(materialize(ground_truth)), "vec_id")
        neighbour_leaves = dict(
            neighbours.groupBy("query_id").agg(collect_list("leaves")).collect()
        )
        required_probes = [1]
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), extract_vectors(sample)
        ):
            leaf_ranks = np.argsort(list(self.forest.walk(vector))) + 1
            required_probes += [
                leaf_ranks[leaves].min()
                for leaves in neighbour_leaves.get(query_id, [])
            ]
        return int(np.quantile(required_probes, recall, method="higher"))

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimensions
        )

    def _residents(self, k: int) -> DataFrame:
        """Return one row per vector and tree. Among identical vectors, only the first ``k + 1`` can be in a top k."""
        digest = sha2(col("embedding").cast("string"), 256)
        duplicate_rank = dense_rank().over(
            Window.partitionBy("digest").orderBy("vec_id")
        )
        rows = (
            self.rows.withColumn("digest", digest)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
        )
        rows = rows.select("vec_id", "embedding", explode("leaves").alias("leaf"))
        branch = floor(col("leaf") / self.leaves_per_branch)
        return rows.select(
            "vec_id", "embedding", branch.alias("branch"), array("leaf").alias("leaves")
        )

    def _route(
        self, queries: DataFrame, probes: int, leaf_sizes: np.ndarray, k: int
    ) -> DataFrame:
        """Return one row per query and branch, with the ``leaves`` to probe in that branch."""
        planes = self.planes
        leaves_per_branch = self.leaves_per_branch
        # A vector appears at most once per tree, so this many candidates include k distinct vectors besides the query.
        min_candidates = (k + 1) * len(self.forest.offsets)

        def select_leaves(vector: np.ndarray) -> list[int]:
            leaf_iter = Forest(*planes.value).walk(vector)
            leaves = list(islice(leaf_iter, probes))
            while leaf_sizes[leaves].sum() < min_candidates and (
                next_leaves := list(islice(leaf_iter, len(leaves)))
            ):
                leaves += next_leaves
            return leaves

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch[start : start + _ROUTING_BATCH_SIZE]
                    leaf_lists = list(map(select_leaves, extract_vectors(chunk)))
                    query_indices = np.repeat(
                        np.arange(len(chunk)), list(map(len, leaf_lists))
                    )
                    leaves = np.concatenate(leaf_lists)
                    routes = group_into_lists(
                        query_indices * len(leaf_sizes) + leaves // leaves_per_branch,
                        "visit",
                        leaves=leaves,
                    )
                    row_indices, branch_ids = np.divmod(
                        routes["visit"].to_numpy(), len(leaf_sizes)
                    )
                    rows = chunk.take(row_indices).append_column(
                        "branch", pa.array(branch_ids)
                    )
                    yield rows.append_column("leaves", routes["leaves"])

        routing_columns = {
            "branch": lit(None).cast("long"),
            "leaves": lit(None).cast("array<long>"),
        }
        return repartition_for_fan_out(queries, "vec_id").mapInArrow(
            route_batches, queries.withColumns(routing_columns).schema
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    is_valid = col("vec_id").isNotNull() & squared_norm.between(
        math.ulp(0), np.finfo(float).max.item()
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    unique_matches = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k(unique_matches, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
