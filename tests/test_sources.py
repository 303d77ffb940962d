"""Tests for source readers and dataset storage."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error
from haunts.sources import datasets
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder
from haunts.sources.schemas import SOURCE_SCHEMAS, SchemaMismatch
from haunts.sources.tables import read_parquet_sources, read_parquet_stream
from tests.support import tuples


def test_schema_error_reports_every_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "latitude": [1.0]}), tmp_path / "users.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="users: column id is string, not bigint; column longitude is missing",
    ):
        read_parquet_sources(spark, str(tmp_path)).table("users")


def test_stream_accepts_empty_source_but_rejects_schema_mismatch(spark, tmp_path):
    ratings_dir = tmp_path / "ratings.parquet"
    ratings_dir.mkdir()
    assert (
        read_parquet_stream(spark, str(tmp_path), "ratings").schema
        == SOURCE_SCHEMAS["ratings"]
    )
    pq.write_table(
        pa.table({"user_id": [1], "venue_id": [1]}), ratings_dir / "0.parquet"
    )
    with pytest.raises(SchemaMismatch, match="rating is missing"):
        read_parquet_stream(spark, str(tmp_path), "ratings")


def test_narrower_types_are_widened_and_extra_columns_dropped(spark, tmp_path):
    source_data = {
        "name": ["x"],
        "longitude": pa.array([2.5], "float32"),
        "latitude": [1.0],
        "id": pa.array([7], "int32"),
    }
    pq.write_table(pa.table(source_data), tmp_path / "users.parquet")
    users_df = read_parquet_sources(spark, str(tmp_path)).users
    assert users_df.schema == SOURCE_SCHEMAS["users"]
    assert tuples(users_df) == [(7, 1.0, 2.5)]


@pytest.fixture(scope="module")
def database(spark, odd_folder):
    """Create an in-memory Derby database in the Spark JVM (no server or port) and return its JDBC URL.

    Derby does not support NaN, so coordinates are stored as strings and must be cast to the declared schema.
    """
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    statement = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    for table, df in read_parquet_sources(spark, odd_folder).by_name().items():
        string_casts = {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        df.withColumns(string_casts).write.jdbc(url, f"stored_{table}")
        select_exprs = (
            f'CAST("{name}" AS VARCHAR(32))' if name in string_casts else f'"{name}"'
            for name in df.columns
        )
        select_sql = f"SELECT {', '.join(select_exprs)} FROM stored_{table}"
        statement.execute(
            f"CREATE VIEW {table} ({', '.join(df.columns)}) AS {select_sql}"
        )
    return url


@pytest.fixture
def dataset(spark, tmp_path):
    letters_dataset = Dataset(
        Folder(spark, str(tmp_path / "letters")), "key bigint, letter string", ["key"]
    )
    letters_dataset.publish(
        create_single_partition_df(
            letters_dataset, (1, "a"), (1, "b"), (2, "c"), (None, "d")
        )
    )
    return letters_dataset


def create_single_partition_df(dataset, *rows):
    return dataset.folder.spark.createDataFrame(rows, dataset.schema).coalesce(1)


def test_upsert_replaces_all_rows_per_key_and_is_idempotent(dataset):
    published_rows = tuples(dataset.read())
    dataset.upsert(
        create_single_partition_df(dataset, (1, "x"), (None, "y"), (3, "z")), "first"
    )
    dataset.upsert(
        create_single_partition_df(dataset, (3, "w")),
        "second",
        deleted=create_single_partition_df(dataset, (2, "")).select("key"),
    )
    dataset.upsert(create_single_partition_df(dataset, (3, "z")), "first")
    assert tuples(dataset.read()) == [(1, "x"), (3, "w"), (None, "y")]
    assert tuples(dataset.read(before="first")) == published_rows


def test_summarize_aggregates_each_directory_before_merging_updates(dataset):
    def count_letters(df):
        assert len({file.rsplit("/", 1)[0] for file in df.inputFiles()}) == 1
        return df.groupBy("key").count()

    dataset.upsert(
        create_single_partition_df(
            dataset, (None, "x"), (None, "y"), (3, "z"), (3, "z")
        ),
        "first",
    )
    dataset.upsert(
        create_single_partition_df(dataset, (3, "w")),
        "second",
        deleted=create_single_partition_df(dataset, (2, "")).select("key"),
    )
    assert tuples(dataset.summarize(count_letters)) == [(1, 2), (3, 1), (None, 2)]


def test_failed_upsert_preserves_data_and_can_be_retried(dataset):
    published_rows = tuples(dataset.read())
    failing_df = create_single_partition_df(dataset, (1, "x")).withColumn(
        "letter", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        dataset.upsert(failing_df, "batch")
    assert tuples(dataset.read()) == published_rows
    dataset.upsert(create_single_partition_df(dataset, (1, "x")), "batch")
    assert tuples(dataset.read()) == [(1, "x"), (2, "c"), (None, "d")]


def test_compaction_limits_number_of_directories_read(dataset, monkeypatch):
    monkeypatch.setattr(datasets, "UPDATES_PER_MERGE", 2)
    dataset.upsert(
        create_single_partition_df(dataset, (1, "x")),
        "first",
        deleted=create_single_partition_df(dataset, (None, "")).select("key"),
    )
    expected = {1: "x", 2: "c"}
    for key, letter, expected_dir_count in [
        (3, "y", 2),
        (1, "z", 3),
        (4, "v", 2),
        (3, "w", 3),
    ]:
        dataset.upsert(create_single_partition_df(dataset, (key, letter)), letter)
        expected[key] = letter
        assert tuples(dataset.read()) == sorted(expected.items())
        assert (
            len({file.rsplit("/", 1)[0] for file in dataset.read().inputFiles()})
            == expected_dir_count
        )
    assert tuples(dataset.read(before="v")) == [(1, "z"), (2, "c"), (3, "y")]


def test_republishing_supersedes_upserts(dataset):
    dataset.upsert(create_single_partition_df(dataset, (1, "x")), "batch")
    dataset.publish(create_single_partition_df(dataset, (1, "new")))
    assert tuples(dataset.read()) == [(1, "new")]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_failed_overwrite_leaves_previous_rows_readable(dataset, tmp_path, mode):
    dataset.upsert(create_single_partition_df(dataset, (1, "x")), "batch")
    previous_rows = tuples(dataset.read())
    new_df = create_single_partition_df(dataset, (0, "new"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            dataset.publish(
                new_df.withColumn("letter", raise_error("stopped").cast("string"))
            )
        assert tuples(dataset.read()) == previous_rows
    with pytest.raises(RuntimeError, match="before any update"):
        dataset.upsert(new_df, "next")

    dataset.publish(new_df, mode)
    expected = [(0, "new"), *(previous_rows if mode == "append" else [])]
    assert tuples(dataset.read()) == expected
    assert dataset.folder.spark.read.orc(
        list(map(str, tmp_path.rglob("*.orc")))
    ).count() == len(expected)


def test_rewrite_interrupted_during_overwrite_completes_on_retry(
    dataset, monkeypatch, tmp_path
):
    def drop_key_two(df):
        return df.filter("NOT key <=> 2")

    def fail_on_overwrite(self, df, folder):
        failing_df = df.withColumn("letter", raise_error("stopped").cast("string"))
        original_write(self, failing_df if folder == self.folder else df, folder)

    dataset.upsert(create_single_partition_df(dataset, (1, "x"), (2, "y")), "batch")
    original_write = Dataset._write
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Dataset, "_write", fail_on_overwrite)
        dataset.rewrite(drop_key_two)
    assert not dataset.folder.is_complete()
    assert tuples(dataset.read()) == [(1, "x"), (None, "d")]
    dataset.rewrite(drop_key_two)
    assert tuples(dataset.read()) == [(1, "x"), (None, "d")]
    assert (
        dataset.folder.spark.read.orc(list(map(str, tmp_path.rglob("*.orc")))).count()
        == 2
    )


def test_reading_unpublished_dataset_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No complete dataset"):
        Dataset(Folder(spark, str(tmp_path)), "key bigint").read()
