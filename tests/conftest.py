import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (tables with NULLs,
    repeated rows and repeated keys)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shopledger.session import build_session

    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(app="tests", master="local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ck})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
