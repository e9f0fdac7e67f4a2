import os
import tempfile

import pytest

from avisos.session import build_session


def data_root(scale: str) -> str:
    """Folder of the tables at one scale, below TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("avisos-tests", master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(work, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")
