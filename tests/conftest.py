import os

import pytest

from fintally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fintally-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
