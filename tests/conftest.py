import os
import tempfile

import pytest

from jobtrace.session import local_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("jobtrace.work.dir", tempfile.mkdtemp(prefix="jobtrace-test-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
