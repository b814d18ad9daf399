import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

TESTS_DIR = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(TESTS_DIR))
sys.path.insert(0, TESTS_DIR)
# Python workers import the library and test helpers from the same folders.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [os.path.dirname(TESTS_DIR), TESTS_DIR, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="riskledger-run-")
