import os

import pytest

from boothlog.operators.units import MAX_WINDOW_ROWS_SETTING
from boothlog.session import session_builder
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, so tune for startup overhead rather than throughput.
SMALL_JOB_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("boothlog tests")
        .master("local[*]")
        .config(map=SMALL_JOB_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # This zone has a DST gap (02:00 to 03:00) on election day, which must not affect results.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that splits window partitions of more than 20 rows across tasks."""
    session = spark.newSession()
    session.conf.set(MAX_WINDOW_ROWS_SETTING, "20")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
