import os
import tempfile

import pytest

from marktspur.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    checkpoint_root(session, tempfile.mkdtemp(prefix="marktspur-ckpt-"))
    yield session
    session.stop()
