import os

import pytest

from tarmac.session import build_session
from tarmac.sources.datasets import SCHEMAS
from tests.odd_rows import odd_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    empty_tables = dict.fromkeys(SCHEMAS, [])
    config_tables = {
        name: odd_tables()[name] for name in ("run_configs", "report_filters")
    }
    return write_dataset(tmp_path_factory.mktemp("empty"), empty_tables | config_tables)


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def any_data(request):
    return request.getfixturevalue(f"{request.param}_data")
