"""Fixtures for a local Spark session, sample data directories and tables built from inline rows."""

import os
from pathlib import Path

import pytest

from escapecast.operators import encoding, joins, sizing
from escapecast.session import build_session, session_settings
from escapecast.sources import tracker
from tests.awkward_rows import make_edge_case_embeddings, make_edge_case_tables
from tests.support import write_input_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    path = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not path.is_dir():
        pytest.skip("the data folder has no copy with odd rows")
    return str(path)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "escapecast-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Fail any test whose plan falls back to a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Skipping checksum files halves the write time for the many small test tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample dataset and a variant with extra nulls and duplicates."""
    return get_sample_dir(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Build a data directory from rows given as dicts. Omitted columns are null and omitted tables are empty."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("tables"), tables
    )


@pytest.fixture(scope="session")
def awkward_dir(write_tables) -> str:
    return write_tables(
        **make_edge_case_tables(seed=1), embeddings=make_edge_case_embeddings(seed=1)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans on small inputs: no broadcasts, salted keys, many partitions and blocks.

    Also sets a session time zone with daylight saving time, which must not shift any timestamp.
    """
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(encoding, "BROADCAST_CODE_BYTES", 8000)
    monkeypatch.setattr(tracker, "LINES_PER_BLOCK", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with session_settings(spark, settings):
        yield
