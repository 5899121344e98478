import os
import tempfile

import pytest

from pitchlake.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the test table folders")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="pitchlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlake-test-"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written tables."""
    from pitchlake.sources.workspace import fresh_dir

    return fresh_dir(spark, "test")
