import os

import pytest

from orderly.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="orderly-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(tables):
    return f"{tables}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(tables):
    return f"{tables}/sf0.001"


@pytest.fixture(scope="session")
def odd(tables):
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return f"{tables}/odd"
