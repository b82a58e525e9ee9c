import os
import tempfile

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tidepool-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
