"""Incremental, reversible deduplication of lines that occur in many documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from haunts.llm.frames import (
    broadcast_if_small,
    select_texts_with_id,
    let,
    filter_documents_by_id,
    text_or_empty,
    with_struct_fields,
    exclude_documents_by_id,
)
from haunts.llm.kernels.batches import slice_by_bytes
from haunts.llm.kernels.cuckoo import CuckooFilter
from haunts.plans.joins import lookup_join
from haunts.plans.scratch import materialize
from haunts.session import get_shuffle_partitions

# A line key is stored as the two halves of its 128-bit hash. The first selects the shard, the second the bucket.
KEY_COLUMNS = ["key_high", "key_low"]
REFERENCES_PER_TASK = 1_000_000

_MIN_SHARDS = 16
_ASCII_WHITESPACE = " \t\n\v\f\r"
_BATCH_BYTES = 2 << 20
_FILTERS_SCHEMA = "shard long, content binary"
_TABLES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for treating a line as a duplicate.

    A line is a duplicate if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. The key is the line with leading and trailing ASCII whitespace removed and A-Z lowercased.
    """

    min_chars: int = 20
    min_documents: int = 3


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a corpus. Updates return a new index and leave this one valid.

    ``references`` has one row per key and document, with the ``line_numbers`` and the hash of the text they refer
    to. ``counts`` has each key's exact ``n_documents`` and its ``keeper``, the largest of those document ids.
    ``filters`` has one cuckoo filter per shard, which stores the duplicate keys in a few bytes each, so that only a
    few lines require a lookup in ``counts``.
    """

    rule: LineDedupRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        rule: LineDedupRule = LineDedupRule(),
        shards: int | None = None,
    ) -> LineIndex:
        """Index ``documents``. If the corpus will grow substantially, set ``shards`` to one per million lines."""
        references = materialize(_build_references(documents, rule))
        shards = shards or max(
            _MIN_SHARDS, math.ceil(references.count() / REFERENCES_PER_TASK)
        )
        counts = materialize(_count_documents_per_key(references))
        return cls(
            rule,
            shards,
            references,
            counts,
            materialize(_build_filters(_find_duplicate_keys(counts, rule, shards))),
        )

    def insert(self, documents: DataFrame) -> LineIndex:
        """Upsert documents. Already indexed documents are replaced, so inserting a batch is idempotent."""
        return self._changed(
            documents.select("doc_id"),
            materialize(_build_references(documents, self.rule)),
        )

    def delete(self, documents: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been indexed. Unknown ids are ignored.

        A line whose keeper is removed either gets a new keeper or stops being a duplicate.
        """
        return self._changed(documents.select("doc_id"), self.references.limit(0))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove each duplicate line from ``text`` in every document except its keeper, which retains all copies.

        Documents that are not indexed, or were indexed with different text, keep all their lines. Adds ``n_lines``,
        the original line count, and ``dropped``, the removed lines with their zero-based line numbers. Null or empty
        text counts as one empty line and is returned as empty. Rows that share an id count as one document, but
        lines are removed from each row based on its own text.
        """
        return self._cut_repeats(
            documents, materialize(filter_documents_by_id(self.references, documents))
        )

    def save(self, path: str) -> None:
        """Write the index, with all updates merged, to a new directory. A partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {**asdict(self.rule), "shards": self.shards}
        self.counts.sparkSession.createDataFrame(
            pa.Table.from_pylist([settings])
        ).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        shards = settings.pop("shards")
        return cls(
            LineDedupRule(**settings),
            shards,
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES),
        )

    def _changed(self, removed_ids: DataFrame, new_references: DataFrame) -> LineIndex:
        """Replace the references of the documents in ``removed_ids`` with ``new_references``.

        Only the affected keys are recounted, and only the delta is written and overlaid on the existing tables.
        """
        removed_ids = materialize(removed_ids.distinct())
        affected_keys = materialize(
            filter_documents_by_id(self.references, removed_ids)
            .unionByName(new_references)
            .select(KEY_COLUMNS)
            .distinct()
        )
        affected_keys = broadcast_if_small(
            affected_keys, len(KEY_COLUMNS) * affected_keys.count()
        )
        references = exclude_documents_by_id(self.references, removed_ids).unionByName(
            new_references
        )
        updated_counts = materialize(
            _count_documents_per_key(
                lookup_join(references, affected_keys, KEY_COLUMNS, "semi")
            )
        )
        counts = self.counts.join(affected_keys, KEY_COLUMNS, "anti").unionByName(
            updated_counts
        )

        old_duplicates = _find_duplicate_keys(
            self.counts.join(affected_keys, KEY_COLUMNS, "semi"), self.rule, self.shards
        )
        new_duplicates = _find_duplicate_keys(updated_counts, self.rule, self.shards)
        changes = new_duplicates.exceptAll(old_duplicates).withColumn(
            "added", lit(True)
        )
        changes = changes.union(
            old_duplicates.exceptAll(new_duplicates).withColumn("added", lit(False))
        )
        updated_filters = materialize(_update_filters(self.filters, changes))
        shards_to_rebuild = updated_filters.filter(col("content").isNull()).select(
            "shard"
        )
        rebuilt_filters = _build_filters(
            _find_duplicate_keys(counts, self.rule, self.shards).join(
                shards_to_rebuild, "shard", "semi"
            )
        )
        filters = materialize(
            updated_filters.filter(col("content").isNotNull()).union(rebuilt_filters)
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def _cut_repeats(self, documents: DataFrame, references: DataFrame) -> DataFrame:
        duplicate_keys = self.counts.filter(
            col("n_documents") >= self.rule.min_documents
        )
        to_remove = lookup_join(
            self._maybe_repeated(references), duplicate_keys, KEY_COLUMNS
        ).filter(col("doc_id") != col("keeper"))
        line_numbers = sort_array(flatten(collect_set("line_numbers")))
        removals = materialize(
            to_remove.groupBy("doc_id", "text_hash")
            .agg(line_numbers)
            .toDF("_cut_id", "_cut_of", "_cut_lines")
        )
        num_values = removals.agg(F.sum(size("_cut_lines") + 3)).first()[0] or 0

        join_condition = (col("doc_id") == col("_cut_id")) & (
            xxhash64(text_or_empty()) == col("_cut_of")
        )
        joined = documents.drop(*removals.columns).join(
            broadcast_if_small(removals, num_values), join_condition, "left"
        )
        return with_struct_fields(
            joined, _remove_lines(coalesce("_cut_lines", array()))
        ).drop(*removals.columns)

    def _maybe_repeated(self, references: DataFrame) -> DataFrame:
        """Return the candidate duplicates: references whose key matches their shard's cuckoo filter.

        Each shard is salted in proportion to its reference count, so even a hot key is spread across tasks.
        """
        rows_per_partition = math.ceil(
            (references.count() + 1) / get_shuffle_partitions(references.sparkSession)
        )
        references = references.withColumn("shard", _shard_id(self.shards))
        num_salts = ceil(
            count("*") / min(rows_per_partition, REFERENCES_PER_TASK)
        ).alias("lanes")
        salt_counts = broadcast_if_small(
            materialize(references.groupBy("shard").agg(num_salts)), 2 * self.shards
        )
        salted_references = references.join(salt_counts, "shard").withColumn(
            "lane", pmod(xxhash64("doc_id"), "lanes")
        )
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        filters = self.filters.join(salt_counts, "shard").select(
            "shard", all_salts.alias("lane"), "content"
        )
        columns = self.references.columns

        def probe_filter(lines: pa.Table, shard_filter: pa.Table) -> pa.Table:
            if not len(shard_filter) or not len(lines):
                return lines.select(columns)[:0]
            is_candidate = CuckooFilter(shard_filter["content"][0].as_py()).contains(
                lines["key_low"].to_numpy()
            )
            return lines.select(columns).filter(is_candidate)

        cogrouped = salted_references.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_filter, self.references.schema)


def deduplicate_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index and deduplicate ``documents`` in a single call. See ``LineIndex.deduplicate``."""
    index = LineIndex.build(documents, rule)
    return index._cut_repeats(documents, index.references)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Reverse ``deduplicate`` by reinserting the ``dropped`` lines into ``text``."""
    line_numbers = array_except(
        sequence(lit(0), col("n_lines").cast("int") - 1), "dropped.number"
    )
    retained_lines = zip_with(
        line_numbers,
        split("text", "\n"),
        lambda n, line: struct(n.alias("number"), line.alias("line")),
    )
    lines = sort_array(
        concat(
            F.filter(retained_lines, lambda entry: entry["number"].isNotNull()),
            "dropped",
        )
    )
    return deduplicated.withColumn("text", array_join(lines["line"], "\n")).drop(
        "n_lines", "dropped"
    )


def _build_references(documents: DataFrame, rule: LineDedupRule) -> DataFrame:
    min_chars = rule.min_chars

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _BATCH_BYTES)
        ):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            keys = pc.ascii_trim(lines.flatten(), _ASCII_WHITESPACE)
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_chars
            )
            row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
            digests = map(
                xxhash.xxh3_128_digest,
                keys.cast(pa.binary()).to_numpy(zero_copy_only=False)[eligible_indices],
            )
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            line_numbers = (
                eligible_indices - lines.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            references = pa.table(
                [row_indices, high, low, line_numbers], ["row", *KEY_COLUMNS, "number"]
            )
            references = references.group_by(
                ["row", *KEY_COLUMNS], use_threads=False
            ).aggregate([("number", "list")])
            for name in ("doc_id", "text_hash"):
                references = references.append_column(
                    name, chunk[name].take(references["row"])
                )
            yield from references.drop_columns("row").rename_columns(
                {"number_list": "line_numbers"}
            ).to_batches()

    schema = "key_high long, key_low long, line_numbers array<int>, doc_id long, text_hash long"
    return (
        select_texts_with_id(documents)
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(hash_lines, schema)
    )


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    key_doc_pairs = references.select(*KEY_COLUMNS, "doc_id").distinct()
    return key_doc_pairs.groupBy(KEY_COLUMNS).agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )


def _shard_id(shards: int) -> Column:
    return pmod("key_high", lit(shards))


def _find_duplicate_keys(
    counts: DataFrame, rule: LineDedupRule, shards: int
) -> DataFrame:
    return counts.filter(col("n_documents") >= rule.min_documents).select(
        _shard_id(shards).alias("shard"), *KEY_COLUMNS
    )


def _build_filters(keys: DataFrame) -> DataFrame:
    def build_filter(shard_keys: pa.Table) -> pa.Table:
        content = CuckooFilter.of(np.sort(shard_keys["key_low"].to_numpy())).to_bytes()
        return pa.table({"shard": shard_keys["shard"][:1], "content": [content]})

    return keys.groupBy("shard").applyInArrow(build_filter, _FILTERS_SCHEMA)


def _update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Add and remove keys in existing filters. ``content`` is null if a shard's filter is missing or overflows."""

    def update_filter(
        key: tuple, shard_filter: pa.Table, shard_changes: pa.Table
    ) -> pa.Table:
        content = None
        if len(shard_filter):
            hashes = shard_changes["key_low"].to_numpy()
            is_added = shard_changes["added"].to_numpy()
            cuckoo_filter = CuckooFilter(shard_filter["content"][0].as_py())
            cuckoo_filter.remove(hashes[~is_added])
            content = (
                cuckoo_filter.to_bytes()
                if cuckoo_filter.insert(np.sort(hashes[is_added]))
                else None
            )
        return pa.table(
            {"shard": [key[0]], "content": pa.array([content], pa.binary())}
        )

    return (
        filters.groupBy("shard")
        .cogroup(changes.groupBy("shard"))
        .applyInArrow(update_filter, _FILTERS_SCHEMA)
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from the text and return a ``text, n_lines, dropped`` struct."""

    def build_struct(lines: Column) -> Column:
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda n: lines[n],
        )
        return struct(
            concat_ws("\n", retained_lines).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            transform(
                line_numbers,
                lambda n: struct(n.alias("number"), lines[n].alias("line")),
            ).alias("dropped"),
        )

    return let(split(text_or_empty(), "\n"), build_struct)
