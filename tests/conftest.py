import os
import tempfile

import pytest

from cohortwise.session import build_session

TABLES = ["customers", "subscriptions", "marketing_touchpoints", "revenue_events", "plan_prices"]


def data_dir(name: str) -> str:
    """Folder of one prepared data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="cohortwise-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwise-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="cohortwise-test-")
