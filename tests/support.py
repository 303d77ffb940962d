"""Helpers for writing small source tables and for comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from haunts.sources.schemas import SOURCE_SCHEMAS


def build_source_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_sources(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all five source tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            build_source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the source tables in ``folder`` and any additional named tables."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's shuffle data files."""
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples sorted by the non-nested columns, with floating-point columns as the last sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point error."""
    schema = (
        expected.schema
        if isinstance(expected, DataFrame)
        else from_arrow_schema(expected.schema, True)
    )
    assert actual.schema.simpleString() == schema.simpleString()
    actual_rows = tuples(actual)
    expected_rows = tuples(expected)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} of {len(expected_rows)} rows differ, first {differences[0]}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _values_match(list(a.items()), list(b.items()))
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return False
