import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from depthbook.session import build_session
    s = build_session("local[4]", 4, "depthbook-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depthbook-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture
def small_pieces(spark):
    """Force several running-count ranges and sample blocks per archive."""
    spark.conf.set("depthbook.prefix.chunkRows", "7")
    spark.conf.set("depthbook.replay.blockSamples", "3")
    yield
    spark.conf.unset("depthbook.prefix.chunkRows")
    spark.conf.unset("depthbook.replay.blockSamples")
