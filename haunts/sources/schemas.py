"""The declared schemas of the source tables and of the published datasets."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "users": _build_schema(id=LongType, latitude=DoubleType, longitude=DoubleType),
    "venues": _build_schema(id=LongType, latitude=DoubleType, longitude=DoubleType),
    "checkins": _build_schema(
        id=LongType,
        user_id=LongType,
        venue_id=LongType,
        latitude=DoubleType,
        longitude=DoubleType,
        created_at=StringType,
    ),
    "ratings": _build_schema(user_id=LongType, venue_id=LongType, rating=IntegerType),
    "socialgraph": _build_schema(first_user_id=LongType, second_user_id=LongType),
}

VENUE_CELLS_SCHEMA = "id bigint, latitude double, longitude double, gh4 string"

INTERACTIONS_SCHEMA = "user_id bigint, venue_id bigint, v_gh4 string, total_venue_chk bigint, rating double"

SERVING_LISTS_SCHEMA = (
    "user_id bigint, rank int, u_gh4 string, venue_id bigint, source string"
)

VISITOR_SUMMARIES_SCHEMA = "v_gh4 string, month date, checkins bigint, visitors binary"

_HISTORY_TYPE = """array<struct<
    id: bigint, venue_id: bigint, latitude: double, longitude: double, c_latitude: double, c_longitude: double,
    created_at: timestamp_ntz, rating: double, total_chk: bigint, checkin_seq: bigint, total_venue_chk: bigint,
    dst: double>>"""

PROFILES_SCHEMA = f"""
    id bigint, u_latitude double, u_longitude double, u_gh4 string, user_id bigint, chks {_HISTORY_TYPE},
    total_chk bigint, distinct_chk bigint, median_dst double, median_rating double, p95_rating double,
    friends array<bigint>, page bigint"""

LINKED_PROFILES_SCHEMA = f"{PROFILES_SCHEMA}, friends_profile array<struct<user_id: bigint, page: bigint, chks: {_HISTORY_TYPE}>>"

# Narrower types that can be losslessly widened to each declared type.
_WIDENS_FROM = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate ``actual_schema`` against the table's declared schema, raising ``SchemaMismatch`` with all errors."""
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    errors = []
    for column in SOURCE_SCHEMAS[table]:
        expected_type = column.dataType.simpleString()
        if column.name not in actual_types:
            errors.append(f"column {column.name} is missing")
        elif actual_types[column.name] not in (
            expected_type,
            *_WIDENS_FROM.get(expected_type, ()),
        ):
            errors.append(
                f"column {column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(f"Source table {table}: {'; '.join(errors)}")
