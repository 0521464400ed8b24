import os

import pytest

from hangar.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", app="hangar-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"
