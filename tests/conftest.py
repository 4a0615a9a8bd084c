import os
from pathlib import Path

import pytest

from quayside import Warehouse, build_session
from tests.dirty_data import generate_dirty_tables, write_tables
from tests.samples import Scenario


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared local SparkSession, in a non-UTC time zone to catch accidental reliance on UTC."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("quayside-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Directory of small input tables in which nearly every row is malformed or an edge case."""
    return write_tables(generate_dirty_tables(seed=1), tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.private(spark)


@pytest.fixture
def scenario(spark) -> Scenario:
    return Scenario(spark)
