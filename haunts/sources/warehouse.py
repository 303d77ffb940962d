"""Storage layout of the datasets under an output root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from haunts.plans.scratch import new_scratch_path
from haunts.sources import schemas
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder
from haunts.sources.tables import Sources

# A reader may hold a whole stripe of nested rows in memory, so keep stripes small and check their size often.
_WIDE_ROW_ORC_OPTIONS = {
    "orc.stripe.size": str(8 * 2**20),
    "orc.rows.between.memory.checks": "1",
}

# Adjacent linked profiles repeat the same histories, so use compression blocks that span many rows.
# The writer's buffers (about 64 MB) count towards the stripe size. IDs are unsorted, so lookups use a Bloom filter.
_LINKED_PROFILE_ORC_OPTIONS = {
    **_WIDE_ROW_ORC_OPTIONS,
    "orc.compress.size": str(2**19),
    "orc.buffer.size.enforce": "true",
    "orc.stripe.size": str(72 * 2**20),
    "orc.stripe.row.count": "256",
    "orc.bloom.filter.columns": "user_id",
}


class Warehouse:
    """The datasets under ``root``, which defaults to a new folder in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.venues = Dataset(self.root / "venues", schemas.VENUE_CELLS_SCHEMA, ["id"])
        self.interactions = Dataset(
            self.root / "interactions",
            schemas.INTERACTIONS_SCHEMA,
            ["user_id", "venue_id"],
        )
        self.counted_checkins = Dataset(self.root / "counted_checkins", "id bigint")
        self.profiles = Dataset(
            self.root / "profiles",
            schemas.PROFILES_SCHEMA,
            ["user_id"],
            _WIDE_ROW_ORC_OPTIONS,
        )
        self.linked_profiles = Dataset(
            self.root / "linked_profiles",
            schemas.LINKED_PROFILES_SCHEMA,
            ["user_id"],
            _LINKED_PROFILE_ORC_OPTIONS,
        )
        self.serving_lists = Dataset(
            self.root / "serving_lists", schemas.SERVING_LISTS_SCHEMA, ["user_id"]
        )
        self.visitor_summaries = Dataset(
            self.root / "visitor_summaries", schemas.VISITOR_SUMMARIES_SCHEMA
        )
        self.model_folder = (self.root / "rating_model").path

    def raw(self, table: str) -> Dataset:
        """Return the dataset holding the unmodified copy of a source table."""
        return Dataset(self.root / "raw" / table, schemas.SOURCE_SCHEMAS[table].toDDL())

    def raw_sources(self) -> Sources:
        return Sources(lambda table: self.raw(table).read())
