import os
import tempfile

import duckdb
import pytest

from linecraft.session import build_session

TABLES = ["movie_lines", "rating_lines", "trip_lines", "corpus_lines",
          "greeting_requests", "number_bags"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "linecraft-tests",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linecraft-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_folder}/{t}.parquet'")
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="linecraft-test-")
