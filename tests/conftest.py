import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    from shopgrid.session import build_session
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", 8, checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck01(sf01):
    from frames import duck_for
    return duck_for(sf01)


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    from frames import duck_for
    return duck_for(odd)


@pytest.fixture(scope="session")
def duck001(sf001):
    from frames import duck_for
    return duck_for(sf001)
