import os
import tempfile

import pytest

from larder.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larder-tests-")
    session = build_session(
        master="local[4]", app_name="larder-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "6g",
               "spark.sql.ansi.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")
