import os
import tempfile

import pytest

from driftflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="driftflow-tests", shuffle_partitions=8, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="driftflow-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data("sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="driftflow-case-")
