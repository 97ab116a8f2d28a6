import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlog-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def small_dir():
    """The smallest scale of the shared tables (override with TEST_SF)."""
    return os.path.join(data_root(), os.environ.get("TEST_SF", "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir():
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch():
    d = tempfile.mkdtemp(prefix="fleetlog-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
