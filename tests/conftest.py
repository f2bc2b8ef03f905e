import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from riskloom.settings import Settings
from riskloom.sources.schemas import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import force_large_table_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("riskloom tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables large enough to train a useful model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def settings(tmp_path):
    """Settings whose output folder all jobs of one test share."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def sliced(spark):
    with force_large_table_paths(spark):
        yield
