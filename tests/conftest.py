import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.market import build_market, write_dataset
from tickloom.sources.dataset import SCHEMAS
from tickloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone whose DST gap overlaps the test tick timestamps."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark config options for the duration of a test."""
    keys = set()

    def set_option(key: str, value: object) -> None:
        keys.add(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def sliced(configure: Callable[[str, object], None]) -> None:
    """Lower the slice size so that keys with more than a few dozen rows count as hot keys."""
    configure("spark.tickloom.sliceRows", 16)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def market() -> dict[str, list[dict]]:
    return build_market()


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, market, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), market)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))
