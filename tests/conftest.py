"""Session-scoped fixtures shared by all tests: the Spark session and the shop datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from spendcast.session import JOB_SETTINGS
from spendcast.sources.shop import SHOP_TABLE_SCHEMAS, get_shop_table_path
from tests import awkward
from tests.building import write_parquet_file

# The tests run many tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


def get_generated_shop_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a non-UTC time zone, so every test also checks time zone independence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=JOB_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Path to the smallest generated shop dataset."""
    return get_generated_shop_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_shop():
    """Path to a generated shop dataset with enough rows to measure accuracy."""
    return get_generated_shop_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory):
    """Path to a small shop dataset of edge cases."""
    data_dir = str(tmp_path_factory.mktemp("awkward-shop"))
    for name, schema in SHOP_TABLE_SCHEMAS.items():
        write_parquet_file(
            get_shop_table_path(data_dir, name), getattr(awkward, name)(), schema
        )
    return data_dir


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    """Path to a shop dataset whose tables are all empty."""
    data_dir = str(tmp_path_factory.mktemp("empty-shop"))
    for name, schema in SHOP_TABLE_SCHEMAS.items():
        write_parquet_file(get_shop_table_path(data_dir, name), [], schema)
    return data_dir
