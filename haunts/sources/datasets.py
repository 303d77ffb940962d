"""An ORC dataset that supports full overwrites and upserts by key.

A published dataset is a plain ORC folder. Each update writes its changed rows to a new numbered folder under
``_changes`` and becomes visible only once its commit marker exists. Update cost is therefore proportional to the
change, an interrupted write leaves existing data readable, and replayed batches are detected. Update folders are
addressed by version number and never listed, so a long history does not degrade performance.

During an overwrite, or after an interrupted one, reads fall back to a standby copy in a sibling folder.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from haunts.plans.joins import lookup_join, union_by_name
from haunts.plans.scratch import materialize
from haunts.session import empty_table
from haunts.sources.folders import Folder

# Every eighth update also compacts the previous seven, every 64th the previous 63, and so on. This limits
# the number of folders merged on read without rewriting the published base data.
UPDATES_PER_MERGE = 8

_DELETED = "_deleted"
_AGE = "_age"
_COMMITTED = "_COMMITTED"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Dataset:
    """A single-writer, merge-on-read dataset. An update replaces all rows for each ``key`` it contains.

    Without a key, updates are appended. ``partition`` optionally names an integer partition column, which must be
    part of the key if there is one. ``up_to`` hides all later versions; the next update overwrites the first of them.
    """

    folder: Folder
    schema: str
    key: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    up_to: int | None = None

    def publish(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write the dataset using the given Spark save mode.

        Overwriting also supersedes earlier updates. The old rows are served from standby until the write completes.
        """
        if mode != "overwrite":
            self._recover()
        elif self.folder.is_complete():
            self._stand_by(self.read())
        self._write(df, self.folder, mode)
        self._stand_down()

    def publish_waves(self, waves: Iterable[DataFrame]) -> None:
        """Overwrite the dataset like ``publish``, writing one or more DataFrames from ``waves`` sequentially.

        The success marker is created only after the last write, so readers never see partial output.
        """
        if self.folder.is_complete():
            self._stand_by(self.read())
        no_marker_dataset = replace(
            self, write_options={**self.write_options, _SUCCESS_MARKER_SETTING: "false"}
        )
        for index, df in enumerate(waves):
            no_marker_dataset._write(
                df, self.folder, "append" if index else "overwrite"
            )
        self.folder.mark_complete()
        self._stand_down()

    def create_if_missing(self) -> None:
        """Create an empty dataset if none exists, so that it can receive updates."""
        if not self.folder.is_complete():
            self.publish(empty_table(self.folder.spark, self.schema), mode="append")

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        order_by: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite the dataset with the result of ``transform``, leaving no files with the old rows.

        The new rows are staged in the standby folder during the overwrite. If it is interrupted, the next rewrite
        recovers from that copy.
        """
        self._recover(order_by)
        self._stand_by(transform(self.read()))
        self._take_over(order_by)

    def version(self) -> int:
        """Return the number of committed updates since the dataset was published, capped at ``up_to``."""

        def is_missing(version: int) -> bool:
            return not (self._update_folder(version) / _COMMITTED).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return latest_version if self.up_to is None else min(latest_version, self.up_to)

    def at(self, version: int) -> Dataset:
        """Return the dataset as of ``version``."""
        return replace(self, up_to=version)

    def number_of(self, batch_id: str) -> int | None:
        """Return the 1-based version that committed ``batch_id``, or ``None`` if there is none."""
        for version in map(int, (self.folder / "_batches" / batch_id).names()):
            if (
                self._update_folder(version) / f"_batch-{batch_id}"
            ).exists() and version <= self.version():
                return version
        return None

    def read(
        self, before: str | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or those preceding batch ``before`` if committed, optionally only in ``partitions``."""
        batch_version = before and self.number_of(before)
        base_df = self._scan(self._published, partitions).drop(_DELETED)
        changes = [
            self._scan(folder, partitions)
            for folder in self._changes(
                batch_version - 1 if batch_version else self.version()
            )
        ]
        return self._updated(base_df, changes)

    def summarize(
        self, aggregate_by_key: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate_by_key`` to the current rows. It must aggregate each key independently and retain the key.

        Each folder is aggregated before the updates are merged, to avoid shuffling wide rows.
        """

        def aggregate_folder(folder: Folder) -> DataFrame:
            df = self._scan(folder)
            live_rows = df.filter(isnull(_DELETED)).drop(_DELETED)
            tombstones = df.filter(_DELETED)
            return materialize(
                union_by_name(
                    aggregate_by_key(live_rows), tombstones.select(*self.key, _DELETED)
                )
            )

        changes = [aggregate_folder(folder) for folder in self._changes(self.version())]
        return (
            self._updated(aggregate_folder(self._published).drop(_DELETED), changes)
            if changes
            else aggregate_by_key(self.read())
        )

    def upsert(
        self, df: DataFrame, batch_id: str, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``deleted``, unless ``batch_id`` is already committed."""
        if self._is_interrupted():
            raise RuntimeError(
                f"Overwriting {self.folder.path} was stopped; run that job again before any update"
            )
        if self.number_of(batch_id):
            return
        df = df.withColumn(_DELETED, lit(None).cast("boolean"))
        if deleted is not None:
            df = union_by_name(df, deleted.withColumn(_DELETED, lit(True)))
        version = self.version() + 1
        update_folder = self._update_folder(version)
        folders_to_compact = self._changes(
            version - 1, version - _count_covered_updates(version)
        )
        self._write(
            self._newest([df, *map(self._scan, folders_to_compact)]), update_folder
        )
        (self.folder / "_batches" / batch_id).mark(str(version))
        update_folder.mark(f"_batch-{batch_id}")
        update_folder.mark(_COMMITTED)

    @property
    def _standby(self) -> Folder:
        return Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}_standby")

    @property
    def _published(self) -> Folder:
        return self._standby if self._is_interrupted() else self.folder

    def _updated(self, base_df: DataFrame, changes: Sequence[DataFrame]) -> DataFrame:
        if not changes:
            return base_df
        unchanged_df = (
            lookup_join(
                base_df, union_by_name(*changes).select(*self.key), self.key, "anti"
            )
            if self.key
            else base_df
        )
        return unchanged_df.unionByName(
            self._newest(changes).filter(isnull(_DELETED)).drop(_DELETED)
        )

    def _is_interrupted(self) -> bool:
        return not self.folder.is_complete() and (self._standby / _COMMITTED).exists()

    def _stand_by(self, df: DataFrame) -> None:
        self._write(df, self._standby)
        self._standby.mark(_COMMITTED)

    def _stand_down(self) -> None:
        if (self._standby / _COMMITTED).exists():
            self._write(empty_table(self.folder.spark, self.schema), self._standby)

    def _take_over(self, order_by: Sequence[Column | str]) -> None:
        df = self._scan(self._standby).drop(_DELETED)
        self._write(df.orderBy(*order_by) if order_by else df, self.folder)
        self._stand_down()

    def _recover(self, order_by: Sequence[Column | str] = ()) -> None:
        if self._is_interrupted():
            self._take_over(order_by)

    def _update_folder(self, version: int) -> Folder:
        return self.folder / "_changes" / f"{version:010d}"

    def _write(self, df: DataFrame, folder: Folder, mode: str = "overwrite") -> None:
        df = df.hint("rebalance", self.partition) if self.partition else df
        df.write.options(**self.write_options).orc(
            folder.path, mode=mode, partitionBy=self.partition
        )

    def _scan(
        self, folder: Folder, partitions: Collection[int] | None = None
    ) -> DataFrame:
        if not folder.is_complete():
            raise FileNotFoundError(
                f"No complete dataset has been written to {folder.path}"
            )
        schema = f"{self.schema}, {_DELETED} boolean"
        reader = folder.spark.read.schema(schema)
        if partitions is None:
            return reader.orc(folder.path)
        paths = [
            partition_folder.path
            for value in partitions
            if (partition_folder := folder / f"{self.partition}={value}").exists()
        ]
        return (
            reader.option("basePath", folder.path).orc(paths)
            if paths
            else empty_table(folder.spark, schema)
        )

    def _changes(self, last: int, after: int = 0) -> list[Folder]:
        """Return the fewest folders covering versions ``after + 1`` through ``last``, newest first."""
        folders = []
        while last > after:
            folders.append(self._update_folder(last))
            last -= _count_covered_updates(last)
        return folders

    def _newest(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Return the latest rows for each key, given ``changes`` ordered newest first."""
        if len(changes) == 1 or not self.key:
            return union_by_name(*changes)
        changes_with_age = union_by_name(
            *(df.withColumn(_AGE, lit(age)) for age, df in enumerate(changes))
        )
        min_age_per_key = changes_with_age.groupBy(*self.key).agg(
            F.min(_AGE).alias(_AGE)
        )
        return lookup_join(
            changes_with_age, min_age_per_key, [*self.key, _AGE], "semi"
        ).drop(_AGE)


def _count_covered_updates(version: int) -> int:
    count = 1
    while version % (count * UPDATES_PER_MERGE) == 0:
        count *= UPDATES_PER_MERGE
    return count
