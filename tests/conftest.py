import os
import tempfile

import pytest

from shoplake.session import local_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="shoplake-tests-")
    session = local_session("2", shuffle_partitions=4, app_name="shoplake-tests",
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": f"{folder}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplake-run-")
