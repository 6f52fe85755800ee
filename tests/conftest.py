import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roomledger import build_session
from roomledger.operators import sizing
from tests.odd_database import EdgeCaseDataGenerator
from tests.support import write_database

SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.stage.maxConsecutiveAttempts": "50",
    "spark.ui.showConsoleProgress": "false",
    # On a few hundred rows, full JIT optimization costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Use a time zone with daylight saving to catch code that treats wall-clock times as instants.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        SPARK_SETTINGS
        | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic sample database with ten branches."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_database(
        tmp_path_factory.mktemp("odd"), EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_database(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: disable automatic broadcast joins and lower the hot-key threshold to ten rows."""
    monkeypatch.setattr(sizing, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
