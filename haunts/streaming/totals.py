"""Running totals per user-venue pair and per user. State is fixed-size per key, and changed rows are upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct, when

from haunts.functions.times import parse_time
from haunts.operators.checkins import venue_cells
from haunts.operators.interactions import PAIR_KEY, to_interaction_matrix
from haunts.plans.joins import lookup_join
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder
from haunts.sources.schemas import INTERACTIONS_SCHEMA
from haunts.streaming.repeats import deduplicate_stream
from haunts.streaming.runner import StreamJob, build_foreach_batch_writer

USER_STATES_SCHEMA = """
    user_id bigint, total_chk bigint, distinct_chk bigint, last_seen timestamp_ntz, last_venue_id bigint,
    last_gh4 string"""


def build_interaction_matrix_job(
    checkins: DataFrame, ratings: DataFrame, venues: DataFrame, folder: Folder
) -> StreamJob:
    """Build a job that maintains the interaction matrix from the check-in and rating streams.

    A rating is held in state and not written until its user-venue pair has a visit.
    """
    matrix = Dataset(folder / "interactions", INTERACTIONS_SCHEMA, PAIR_KEY)
    matrix.create_if_missing()
    events = checkins.select(*PAIR_KEY, lit(1).alias("visit")).unionByName(
        ratings.dropna(), allowMissingColumns=True
    )
    pair_totals = events.groupBy(*PAIR_KEY).agg(
        count("visit").alias("visits"), avg("rating").alias("rating")
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        matrix.upsert(
            to_interaction_matrix(updates.filter(col("visits") > 0), venues),
            str(batch_id),
        )

    return StreamJob(
        folder,
        {"interactions": build_foreach_batch_writer(pair_totals, upsert_batch)},
        matrix.read,
    )


def build_user_states_job(
    checkins: DataFrame, venues: DataFrame, folder: Folder
) -> StreamJob:
    """Build a job that maintains each user's check-in totals and latest venue.

    Distinct venues are counted from deduplicated user-venue pairs to avoid keeping a set of venues in each user's state.
    """
    user_states = Dataset(folder / "users", USER_STATES_SCHEMA, ["user_id"])
    user_states.create_if_missing()
    parsed = checkins.filter(isnotnull("user_id")).withColumn(
        "created_at", parse_time("created_at")
    )
    visit = when(
        isnotnull("created_at") & isnotnull("venue_id"),
        struct("created_at", "id", "venue_id"),
    )
    distinct_pairs = deduplicate_stream(checkins.select(*PAIR_KEY).dropna(), PAIR_KEY)
    events = parsed.select("user_id", "id", visit.alias("visit")).unionByName(
        distinct_pairs, allowMissingColumns=True
    )
    user_totals = events.groupBy("user_id").agg(
        count("id").alias("total_chk"),
        count("venue_id").alias("distinct_chk"),
        F.max("visit")["created_at"].alias("last_seen"),
        F.max("visit")["venue_id"].alias("last_venue_id"),
    )
    cells = venue_cells(venues).toDF("last_venue_id", "last_gh4")

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        user_states.upsert(
            lookup_join(updates, cells, "last_venue_id", "left"), str(batch_id)
        )

    return StreamJob(
        folder,
        {"users": build_foreach_batch_writer(user_totals, upsert_batch)},
        user_states.read,
    )
