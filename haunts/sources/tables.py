"""Batch and streaming Parquet readers for the five source tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from haunts.sources.schemas import SOURCE_SCHEMAS, check_schema


class Sources:
    """The source tables with their declared schemas, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def venues(self) -> DataFrame:
        return self.table("venues")

    @property
    def checkins(self) -> DataFrame:
        return self.table("checkins")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def socialgraph(self) -> DataFrame:
        return self.table("socialgraph")

    def with_checkins(self, checkins: DataFrame) -> Sources:
        """Return a copy with the check-ins replaced, for example by a newly arrived batch."""
        return Sources(
            lambda name: checkins if name == "checkins" else self.table(name)
        )

    def divided(self, condition: Column) -> tuple[Sources, Sources]:
        """Split into two ``Sources``: one with the check-ins matching ``condition`` and one with the rest."""
        is_match = condition.eqNullSafe(True)
        return self.with_checkins(self.checkins.filter(is_match)), self.with_checkins(
            self.checkins.filter(~is_match)
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCE_SCHEMAS}


def read_parquet_sources(spark: SparkSession, folder: str) -> Sources:
    """Read each source table from ``<folder>/<name>.parquet``, which may be a file or a folder of files.

    The stored schema is validated first, because applying the declared schema would fill missing columns with nulls.
    """

    def load_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        check_schema(name, spark.read.parquet(path).schema)
        return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)

    return Sources(load_table)


def read_parquet_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 2**38
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up new files as they arrive.

    A backlog is processed in micro-batches of about ``batch_bytes``, which limits the work lost on interruption.
    """
    # A stream may start before its first file has arrived, in which case there is no stored schema to validate.
    with suppress(AnalysisException):
        check_schema(name, spark.read.parquet(f"{folder}/{name}.parquet").schema)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern, which can also match a single file; a plain path must be a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")
