from __future__ import annotations

import os
from pathlib import Path

import pytest

from haunts.plans.hot_keys import HOT_KEY_MIN_ROWS_SETTING
from haunts.session import build_session, overridden
from tests.odd_world import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that wrongly depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs by splitting hot keys and disabling automatic broadcast joins."""
    with overridden(
        spark,
        {HOT_KEY_MIN_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
