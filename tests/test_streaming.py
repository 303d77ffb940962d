"""Streaming jobs converge to their batch results regardless of arrival order or micro-batch replays."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from haunts.functions.times import timestamp_literal
from haunts.queries import checkins_sql, publishing_sql, streams, streams_sql
from haunts.queries.common_sql import BASE_CTES
from haunts.session import overridden
from haunts.sources.folders import Folder
from haunts.sources.tables import read_parquet_sources, read_parquet_stream
from haunts.streaming import totals
from haunts.streaming.repeats import deduplicate_locally
from haunts.streaming.runner import (
    period_of,
    period_partitioned_dataset,
    collect_periods,
)
from tests.odd_world import generate_edge_case_tables
from tests.support import assert_tables_equal, run_sql, build_source_table, tuples

CASES = [
    (streams.stream_located_checkins, checkins_sql.LOCATED_CHECKINS),
    (streams.stream_interaction_matrix, publishing_sql.INTERACTION_MATRIX),
    (streams.stream_user_state, streams_sql.USER_STATES),
    (streams.stream_trending_venues, streams_sql.TRENDING_VENUES),
    (streams.stream_outings, streams_sql.OUTINGS),
    (streams.stream_friend_meetings, streams_sql.FRIEND_MEETINGS),
]


class FileStreamHarness:
    """Manage the input directory and state root of a file-based streaming job under test."""

    def __init__(self, base_dir: Path) -> None:
        self.folder = base_dir / "in"
        self.root = base_dir / "out"

    def add(self, **tables) -> None:
        for name, rows in tables.items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(build_source_table(name, rows), table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )

    def run(self, spark, query):
        with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
            return query(spark, str(self.folder), str(self.root))

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
        for commits_dir in self.root.glob("streams/*/checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_shuffled_batches(spark, harness, query):
    tables = generate_edge_case_tables()
    checkins = tables.pop("checkins")
    ratings = tables.pop("ratings")
    random.Random(0).shuffle(checkins)
    harness.add(checkins=checkins[:500], ratings=ratings[:600], **tables)
    harness.run(spark, query)
    harness.add(checkins=checkins[500:-10], ratings=ratings[600:])
    harness.run(spark, query)
    harness.forget_last_commit()
    harness.add(checkins=checkins[-10:])
    return harness.run(spark, query)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_stream_matches_batch_despite_late_rows_restarts_and_replays(
    spark, odd_folder, tmp_path, query, sql
):
    assert_tables_equal(
        run_in_shuffled_batches(spark, FileStreamHarness(tmp_path), query),
        run_sql(odd_folder, sql),
    )


def test_deduplicates_checkins_and_quarantines_invalid_rows(
    spark, odd_folder, tmp_path
):
    harness = FileStreamHarness(tmp_path)
    visits_df = run_in_shuffled_batches(
        spark, harness, streams.stream_distinct_checkins
    )
    distinct_checkins = run_sql(
        odd_folder,
        f"{BASE_CTES} SELECT DISTINCT user_id, venue_id, created_at FROM usable",
    )
    assert_tables_equal(visits_df.drop("id"), distinct_checkins)
    valid_checkins = run_sql(
        odd_folder, f"{BASE_CTES} SELECT user_id, venue_id, created_at, id FROM usable"
    )
    assert set(tuples(visits_df)) < set(tuples(valid_checkins))

    quarantine_df = spark.read.orc(
        str(harness.root / "streams/distinct_checkins/quarantine")
    )
    invalid_checkins = run_sql(
        odd_folder, f"{BASE_CTES} FROM checkins ANTI JOIN usable USING (id)"
    )
    assert_tables_equal(quarantine_df.drop("reason"), invalid_checkins)
    assert tuples(quarantine_df.select("reason").distinct()) == [
        ("null_user",),
        ("null_venue",),
        ("unreadable_time",),
    ]


def test_late_checkin_merges_two_outings(spark, tmp_path):
    def ingest_and_get_outings(*visits):
        harness.add(
            checkins=[
                (n, 1, venue, None, None, f"2023-01-01 {time}")
                for n, venue, time in visits
            ]
        )
        outings = tuples(harness.run(spark, streams.stream_outings))
        return [(start.hour, end.hour, *counts) for _, start, end, *counts in outings]

    harness = FileStreamHarness(tmp_path)
    assert ingest_and_get_outings((1, 5, "10:00"), (2, 6, "16:00")) == [
        (10, 10, 1, 1),
        (16, 16, 1, 1),
    ]
    assert ingest_and_get_outings((3, 5, "13:00"), (4, None, "19:00:00.001")) == [
        (10, 16, 3, 2),
        (19, 19, 1, 0),
    ]


def test_multi_week_outing_can_be_extended_at_either_end(spark, tmp_path):
    times = [datetime(2023, 1, 1) + timedelta(hours=2 * n) for n in range(300)]
    harness = FileStreamHarness(tmp_path)
    checkins = [(n, 1, n % 7, None, None, str(time)) for n, time in enumerate(times)]
    for batch in (checkins[1:-1], checkins[:1], checkins[-1:]):
        harness.add(checkins=batch)
        outings_df = harness.run(spark, streams.stream_outings)
    assert tuples(outings_df) == [(1, times[0], times[-1], 300, 7)]


def test_lookback_read_cost_stays_bounded_after_thirty_batches(
    spark, tmp_path, monkeypatch
):
    event_log = period_partitioned_dataset(
        Folder(spark, str(tmp_path)), "time timestamp_ntz"
    )
    time_col = col("time")
    for batch_id in range(30):
        batch_df = spark.range(5, numPartitions=1).select(
            timestamp_literal(datetime(2023, 1, 2) + timedelta(4 * batch_id)).alias(
                "time"
            )
        )
        event_log.upsert(
            batch_df.withColumn("period", period_of(time_col)), str(batch_id)
        )
    accessed_paths = []
    original_locate = Folder._locate
    monkeypatch.setattr(
        Folder,
        "_locate",
        lambda folder: accessed_paths.append(folder.path) or original_locate(folder),
    )
    recent_df = event_log.read(partitions=collect_periods(batch_df, time_col, time_col))
    assert len(accessed_paths) <= 32 and not any("*" in path for path in accessed_paths)
    assert len(recent_df.inputFiles()) <= 2 and 5 <= recent_df.count() <= 10
    assert event_log.read().count() == 150


def test_local_deduplication_reduces_hot_key_duplicates_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    key_counts_df = deduplicate_locally(df, ["key"]).groupBy("key").count()
    assert key_counts_df.count() == 60_001
    assert key_counts_df.filter("key = -1").first()["count"] <= 10


def test_running_job_ingests_new_files_and_persists_state_to_disk(spark, tmp_path):
    harness = FileStreamHarness(tmp_path)
    harness.add(
        venues=[(5, 42.6, -5.6)], checkins=[(1, 1, 5, None, None, "2023-06-01")]
    )
    checkins_df = read_parquet_stream(spark, str(harness.folder), "checkins")
    job = totals.build_user_states_job(
        checkins_df,
        read_parquet_sources(spark, str(harness.folder)).venues,
        Folder(spark, str(harness.root)),
    )
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.add(
            checkins=[(2, 1, 6, None, None, "2023-01-01"), (3, 1, 5, None, None, None)]
        )
        # The first call may return after a directory listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(job.read()) == [(1, 3, 2, datetime(2023, 6, 1), 5, "ezs4")]
    assert list(harness.root.rglob("*.changelog"))
