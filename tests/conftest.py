import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tabforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tabforge-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder with the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


GOLDEN = [
    (0, "m", -8.0),
    (1, "z", 1.0),
    (2, None, 2.0),
    (3, "z", 4.0),
    (4, "a", 5.0),
    (5, "z", None),
    (6, None, 7.0),
]


@pytest.fixture
def golden(spark):
    """Seven rows on which look-alike encoders and scalers disagree."""
    return spark.createDataFrame(GOLDEN, "id bigint, k string, x double").repartition(3)
