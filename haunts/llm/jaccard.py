"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A single tree over the whole corpus would prune poorly and would not fit in one task. Documents are therefore first
assigned to candidate groups such that every similar pair shares at least one group. Each group is indexed separately,
split into blocks if it is large, and only pairs that pass the tree's upper bound are verified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haunts.llm.components import connected_components
from haunts.llm.frames import (
    broadcast_if_small,
    apply_build_probe_kernel,
    select_texts_with_id,
    filter_documents_by_id,
    exclude_documents_by_id,
)
from haunts.llm.kernels import count_tree, shingles
from haunts.plans.joins import lookup_join, union_by_name
from haunts.plans.ordering import top_k
from haunts.plans.scratch import materialize

# Target block size in shingles. Each document adds a fixed _DOCUMENT_OVERHEAD to its shingle count.
BLOCK_LOAD = 500_000
_DOCUMENT_OVERHEAD = 500
_NUM_ANCHORS = 4

_SAMPLED_BYTES_PER_SHARD = 8 << 20
_MIN_SHARDS = 16
# Sample size, as a multiple of the number of unshared shingles needed to prune a document.
_SAMPLE_FACTOR = 2.25
RARE_HOLDERS = 256


def jaccard_clusters(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id``.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A document's shingle set contains the 64-bit hashes
    of its distinct ``width``-word n-grams; a shorter document yields one shingle of all its words. Two documents are
    linked if their Jaccard similarity is at least ``threshold``, compared using integer arithmetic, and
    ``component_id`` is the smallest id in the connected component. Texts that are null or have no words get an empty
    set and no links. Rows with the same id are deduplicated by keeping the largest set; other columns are ignored.

    Pairs already known to be connected are not verified, so the cost of a very large group of duplicates or
    near-duplicates is linear in its size.
    """
    join = _SimilarityJoin.prepare(documents, width, threshold)
    roots = connected_components(join.spanning_links()).toDF("representative", "root")
    clusters = lookup_join(join.documents, roots, "representative", "left")
    return clusters.select(
        "doc_id", "n_shingles", coalesce("root", "representative").alias("component_id")
    )


def jaccard_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs as defined by ``jaccard_clusters``, without expanding identical shingle sets.

    The first DataFrame has ``doc_id, other_id, jaccard`` for each similar pair of representatives. The second has
    ``doc_id, n_shingles, representative``, where the representative is the smallest id with the same shingle set.
    """
    join = _SimilarityJoin.prepare(documents, width, threshold)
    return join.all_links(), join.documents


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster, preserving all columns."""
    clusters = jaccard_clusters(documents, width, threshold)
    return exclude_documents_by_id(
        documents,
        materialize(clusters.filter("doc_id != component_id").select("doc_id")),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """A prepared self-join: ``sets`` holds the distinct candidate sets and ``members`` their block assignments."""

    threshold: Fraction
    documents: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def prepare(
        cls, documents: DataFrame, width: int, threshold: float
    ) -> _SimilarityJoin:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        threshold = Fraction(threshold).limit_denominator()
        texts = select_texts_with_id(documents)
        set_stats = materialize(_compute_set_stats(texts, width, threshold))
        size = col("n_shingles")
        candidates = set_stats.filter(
            (size > 0) & _can_reach_threshold(size - col("n_unshared"), size, threshold)
        )
        representatives = materialize(
            candidates.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        doc_mapping = lookup_join(
            set_stats,
            representatives.toDF("fingerprint", "first"),
            "fingerprint",
            "left",
        ).select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
        )
        sets = _sets(texts, representatives, width)
        return cls(
            threshold,
            doc_mapping,
            sets,
            _assign_blocks(materialize(_build_candidate_groups(sets, threshold))),
        )

    def spanning_links(self) -> DataFrame:
        """Return edges, larger id first, that give the same connected components as the full similarity graph.

        Each block is self-joined first. A few anchor documents are replicated to every block of their candidate
        group, so that a cluster of near-duplicates gets the same label in all blocks. Only documents outside the
        group's largest cluster then probe its other blocks.
        """
        multi_block = self.members.filter(col("blocks") > 1)
        anchors = _replicate_to_other_blocks(
            top_k(multi_block, ["leader"], ["doc_id"], _NUM_ANCHORS).drop("rank")
        )
        schema = "leader long, block long, doc_id long, label long"
        labelled = materialize(
            self._host(
                self.members.unionByName(anchors),
                None,
                count_tree.label_residents,
                schema,
            )
        )
        edges = labelled.select("doc_id", "label").filter(col("doc_id") != col("label"))
        if not multi_block.count():
            return edges

        build_rows = materialize(
            multi_block.join(labelled, ["leader", "block", "doc_id"])
        )
        cluster_sizes = build_rows.groupBy("leader", "label").count()
        largest = cluster_sizes.groupBy("leader").agg(
            F.max(struct("count", "label"))["label"].alias("largest")
        )
        probe_rows = (
            lookup_join(build_rows, largest, "leader")
            .filter(col("label") != col("largest"))
            .drop("largest")
        )
        cross_block_edges = self._host(
            build_rows,
            _replicate_to_other_blocks(probe_rows),
            count_tree.link_visitors,
            "doc_id long, label long",
        )
        return edges.union(materialize(cross_block_edges))

    def all_links(self) -> DataFrame:
        earlier_blocks = explode(sequence(lit(0), col("block") - 1))
        probe_rows = self.members.filter(col("block") > 0).withColumn(
            "block", earlier_blocks
        )
        schema = "doc_id long, other_id long, jaccard double"
        return self._host(
            self.members, probe_rows, count_tree.list_pairs, schema
        ).distinct()

    def _host(
        self, build_rows: DataFrame, probe_rows: DataFrame | None, kernel, schema: str
    ) -> DataFrame:
        rows = build_rows.withColumn("visiting", lit(False))
        if probe_rows is not None:
            rows = union_by_name(rows, probe_rows.withColumn("visiting", lit(True)))
        rows = lookup_join(
            broadcast_if_small(rows.drop("blocks"), 5 * rows.count()),
            self.sets,
            "doc_id",
        )
        return apply_build_probe_kernel(
            rows,
            count_tree.BLOCK_KEY,
            partial(kernel, threshold=self.threshold),
            schema,
        )


def _can_reach_threshold(
    max_overlap: Column, size: Column, threshold: Fraction
) -> Column:
    """Check whether a set of ``size`` elements can reach the threshold when sharing at most ``max_overlap``."""
    return max_overlap * threshold.denominator >= size * threshold.numerator


def _sample_fraction(threshold: Fraction) -> float:
    return min(1.0, _SAMPLE_FACTOR * float(1 - threshold) + 0.01)


def _compute_set_stats(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each set's size, fingerprint and ``n_unshared``, a lower bound on the shingles unique to it.

    The bound is an exact corpus-wide count over a sampled fraction of the hash space. It is enough to prune most
    documents. The rest proceed to the join, as does any id whose rows have different sets.
    """
    fraction = _sample_fraction(threshold)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        _MIN_SHARDS, math.ceil(total_bytes * fraction / _SAMPLED_BYTES_PER_SHARD)
    )
    stats_schema = "doc_id long, n_shingles long, high long, low long"
    sharded = texts.mapInArrow(
        partial(shingles.deal_shingles, width=width, share=fraction, shards=shards),
        f"shard long, shingles array<long>, holders array<long>, {stats_schema}",
    )
    shard_counts = sharded.groupBy("shard").applyInArrow(
        shingles.count_unshared, f"{stats_schema}, n_unshared long"
    )
    has_one_set = F.min("high") == F.max("high")
    low = when(has_one_set, F.max("low")).otherwise(col("doc_id"))
    set_stats = shard_counts.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        struct(F.max("high").alias("high"), low.alias("low")).alias("fingerprint"),
        when(has_one_set, F.sum("n_unshared")).alias("n_unshared"),
    )
    return set_stats.fillna(0, ["n_unshared"])


def _sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return one ``doc_id, shingles`` row per id in ``ids``. Sets are shuffled only if an id has multiple rows."""
    to_sets = partial(shingles.shingle_lists, width=width)
    sets = materialize(
        filter_documents_by_id(texts, ids).mapInArrow(
            to_sets, "doc_id long, shingles array<long>"
        )
    )
    if sets.count() == ids.count():
        return sets
    return materialize(
        top_k(sets, ["doc_id"], [F.size("shingles").desc(), "shingles"], 1).drop("rank")
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``leader, doc_id, size`` rows such that every similar pair shares a leader, using prefix filtering.

    A shingle's leader is the smallest id of a document containing it. Under any fixed shingle order, the first shingle
    shared by two similar sets must be followed by enough others in both, so a document only needs the leaders of its
    prefix. Rare sampled shingles sort first and are almost always sufficient. Only documents with too few of them
    are regrouped using all their shingles, so boilerplate only groups texts that contain little else.
    """
    fraction = _sample_fraction(threshold)
    sets = sets.withColumn("size", F.size("shingles").cast("long"))
    sampled = F.filter(
        "shingles",
        lambda x: pmod(x, lit(shingles.SAMPLE_BUCKETS))
        < fraction * shingles.SAMPLE_BUCKETS,
    )
    prefix_leaders = materialize(_select_prefix_leaders(sets, sampled, threshold))
    is_rare = col("holders") <= RARE_HOLDERS
    undersampled = sets.filter(
        _can_reach_threshold(col("size") - F.size(sampled), col("size"), threshold)
    )
    fallback_ids = (
        prefix_leaders.filter(~is_rare)
        .select("doc_id")
        .union(undersampled.select("doc_id"))
        .distinct()
    )
    fallback_leaders = _select_prefix_leaders(
        filter_documents_by_id(sets, materialize(fallback_ids)),
        col("shingles"),
        threshold,
    )
    return (
        prefix_leaders.filter(is_rare)
        .union(fallback_leaders)
        .drop("holders")
        .distinct()
    )


def _select_prefix_leaders(
    sets: DataFrame, leading_shingles: Column, threshold: Fraction
) -> DataFrame:
    """Return ``leader, doc_id, size, holders`` for the prefix within ``leading_shingles``, ordered rarest first."""
    selected = sets.select("doc_id", "size", leading_shingles.alias("first"))
    postings = selected.select(
        "doc_id",
        "size",
        F.size("first").alias("taken"),
        explode("first").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    shared = lookup_join(postings, shingle_stats.filter(col("holders") > 1), "shingle")
    shared = shared.groupBy("doc_id", "size", "taken", "holders", "leader").count()
    suffix_count = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), desc("leader"))
    )
    shared = shared.withColumn("rest", suffix_count + col("size") - col("taken"))
    return shared.filter(
        _can_reach_threshold(col("rest"), col("size"), threshold)
    ).select("leader", "doc_id", "size", "holders")


def _assign_blocks(candidate_groups: DataFrame) -> DataFrame:
    """Hash-partition groups of two or more documents into blocks, returning ``leader, blocks, block, doc_id``."""
    n_blocks = least(
        ceil(F.sum(col("size") + _DOCUMENT_OVERHEAD) / BLOCK_LOAD), count("*")
    ).alias("blocks")
    group_sizes = (
        candidate_groups.groupBy("leader")
        .agg(n_blocks, count("*").alias("members"))
        .filter(col("members") > 1)
    )
    block_id = pmod(xxhash64("doc_id"), "blocks").alias("block")
    return materialize(
        lookup_join(candidate_groups, group_sizes, "leader").select(
            "leader", "blocks", block_id, "doc_id"
        )
    )


def _replicate_to_other_blocks(members: DataFrame) -> DataFrame:
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), col("block"))
    return members.withColumn("block", explode(other_blocks))
