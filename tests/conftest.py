"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starling.session import build_session

TABLES = ("reviews", "businesses", "members", "checkins", "follows", "rating_lines", "svm_lines")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "starling-tests", 4)
    session.sparkContext.setLogLevel("ERROR")
    work = tempfile.mkdtemp(prefix="starling-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    session.conf.set("starling.output.dir", os.path.join(work, "output"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name + '.parquet')}')"
        )
    yield con
    con.close()


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="starling-out-")
