import os

import pytest
from tests.support.settings import LOW_LIMIT_CONF, override_conf
from viewtrail.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on the small tables in this folder instead of the made-up shop",
    )


@pytest.fixture(scope="session")
def spark():
    """Local Spark session with three cores and one retry per failed task."""
    session = build_session(
        "local[3,2]", {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    """Path to sample tables with enough rows and signal to train a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    """Path to tables with 10x the rows, enough for an index to prune cells and a model to beat a popularity baseline."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request, spark):
    """Run a test twice: with broadcast plans for small tables and with shuffle plans for large, skewed tables."""
    with override_conf(spark, LOW_LIMIT_CONF if request.param == "shuffled" else {}):
        yield


@pytest.fixture
def database(spark, tmp_path):
    """Provide a function that loads a table into a fresh embedded Derby database and returns its JDBC options."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    jdbc_options = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}

    def load_table(df, table):
        df.write.format("jdbc").options(dbtable=table, **jdbc_options).save()
        return jdbc_options

    return load_table
