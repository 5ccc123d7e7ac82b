import os
import tempfile

import pytest

from shortfall.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="shortfall-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shortfall-ckpt-"))
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="shortfall-test-")
