import os
from pathlib import Path

import pytest

from purser.session import build_session
from purser.sources.output import OutputFolder
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("purser-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"), data_root / "sf0.001")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"), "test")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
