import os
import tempfile

import duckdb
import pytest

from zonelytics.plans import queries as Q
from zonelytics.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="zonelytics-tests", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


TABLES = {
    "clean_ridership": Q.ridership_table,
    "clean_reviews": Q.reviews_table,
    "clean_inspections": Q.inspections_table,
    "clean_arrests": Q.arrests_table,
}


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def clean(request, spark, data_root):
    """The four clean tables written once, read back by Spark and registered in DuckDB."""
    root = f"{data_root}/{request.param}"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    frames = {}
    for name, build in TABLES.items():
        build(spark, root).write.parquet(f"{folder}/{name}")
        frames[name] = spark.read.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    yield frames, con
    con.close()
