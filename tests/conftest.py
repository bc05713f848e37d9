import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from costspark.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="costspark-test-")
    session = build_session("costspark-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": store})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
