import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("subscriber-insights-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/shared")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
