import os

import pytest

from plaguecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("plaguecast-tests", master="local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")
