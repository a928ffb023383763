import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tally.session import build_session

    session = build_session("tally-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tally-test-")


def lines_df(spark, lines, source="f1.txt"):
    """A line table (line_id, source, line_no, line) from Python strings."""
    rows = [(i + 1, source, i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source string, line_no long, line string")
