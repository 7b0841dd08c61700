import os
import tempfile

import pytest

from riskloom.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="riskloom-tests-")
    session = build_session("local[4]", 4, {
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()
