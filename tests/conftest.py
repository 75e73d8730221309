import os
from itertools import count

import hypothesis
import pytest

from quaytally.session import build_session
from tests.awkward import make_edge_case_rows
from tests.support import RAW_SCHEMAS, write_raw_tables

# Disable timing checks: a Spark session runs alongside these tests, making timings unreliable.
hypothesis.settings.register_profile(
    "beside-spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This zone has had DST transitions at midnight on the 1st, which must not affect results.
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the provided test tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the directory of the provided test tables at the smallest scale factor, 0.001."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small raw tables made up mostly of edge cases."""
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory in which every raw table is empty."""
    return write_raw_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(RAW_SCHEMAS, [])
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes rows by table name to a new directory; other tables are empty."""
    counter = count()

    def make_data_dir(**table_rows):
        return write_raw_tables(
            tmp_path / f"data-{next(counter)}",
            **dict.fromkeys(RAW_SCHEMAS, []) | table_rows,
        )

    return make_data_dir


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path."""
    return str(tmp_path / "out")
