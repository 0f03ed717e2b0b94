import os

import pytest

from reelstats.session import build_session
from reelstats.sources.tables import SCHEMAS
from reelstats.sources.workspace import Workspace
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in EDGE_CASE_TABLES.items():
        write_parquet(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_parquet(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)
