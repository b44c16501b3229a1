import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from courtline.session import local_session

    s = local_session("courtline-tests", cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        path = tempfile.mkdtemp(prefix="courtline-test-ckpt-")
        s.sparkContext.setCheckpointDir(path)
        s.conf.set("spark.checkpoint.dir", path)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="courtline-run-")


def rows(df, *order):
    out = df.orderBy(*order).collect() if order else df.collect()
    return [tuple(r) for r in out]
