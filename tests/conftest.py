import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barwright.operators.series import MAX_SLICE_ROWS_KEY
from barwright.operators.summaries import MAX_BROADCAST_BYTES_KEY
from barwright.session import build_session
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("barwright-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the slice and broadcast thresholds so small inputs use the large-data code paths."""
    settings = {MAX_SLICE_ROWS_KEY: "40", MAX_BROADCAST_BYTES_KEY: "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
