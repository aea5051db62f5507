import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from channelmill.session import build_session
from channelmill.sources.catalog import Catalog
from tests.messy_data import write_messy_tables

JVM_OPTIONS = (
    "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate small tables made up mostly of edge cases and return their directory."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def messy(spark: SparkSession, messy_dir: str) -> Catalog:
    return Catalog(spark, messy_dir)


@pytest.fixture
def catalog(spark: SparkSession, tmp_path: Path) -> Catalog:
    """Return an empty catalog for the test to write to."""
    return Catalog(spark, str(tmp_path / "catalog"))
