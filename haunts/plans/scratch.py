"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haunts.session import run_concurrently
from haunts.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchTable(Folder):
    """A uniquely named directory for one intermediate table; the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "table"))

    def fill(self, rows: DataFrame) -> DataFrame:
        try:
            rows.write.parquet(self.path)
        finally:
            self._schedule_removal()
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def _schedule_removal(self) -> None:
        scope = _active_scope.get()
        if scope is None:
            fs, hadoop_path = self._locate()
            fs.deleteOnExit(hadoop_path)
        else:
            scope.append(self)


_active_scope: ContextVar[list[_ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared ``spark.checkpoint.dir`` directory. Local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="haunts-")
        fs, hadoop_path = Folder(spark, root)._locate()
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/haunts-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics.

    The result is read with ``spark``, which defaults to the session of ``rows``. The table is deleted when the
    enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    return _ScratchTable(spark or rows.sparkSession).fill(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


class LoopState:
    """Materialises the state of each iteration, keeping only the latest."""

    def __init__(self) -> None:
        self._table: _ScratchTable | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_table, self._table = self._table, _ScratchTable(rows.sparkSession)
        materialized = self._table.fill(rows)
        if previous_table is not None:
            previous_table.remove()
        return materialized

    def advance_by(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Advance to the result of ``build_fn``, then delete the intermediate tables it materialised."""
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(self.advance, build_fn())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialised in the block on exit. Intended for blocks that end by writing their output."""
    tables: list[_ScratchTable] = []
    token = _active_scope.set(tables)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for table in tables:
            table.remove()
