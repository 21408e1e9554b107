import os

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", "ledgerflow-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
