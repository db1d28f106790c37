import os
from pathlib import Path

import pytest

from fundwright.session import build_session
from tests.support import LARGE_TABLE_CONF, configured
from tests.tangled import write_fuzzed_warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="folder under TEST_DATA_DIR to read"
    )
    parser.addoption(
        "--all-tangled", action="store_true", help="run all queries on tangled tables"
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "fundwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # On inputs this small, compiling plans costs more than running them.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.ui.retainedExecutions": "100",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set"))
    )


@pytest.fixture(scope="session")
def tangled_folder(spark, tmp_path_factory):
    return write_fuzzed_warehouse(tmp_path_factory.mktemp("tangled")).folder


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("fundwright.operators.skew.SAMPLE_FRACTION", 1.0)
    with configured(LARGE_TABLE_CONF):
        yield
