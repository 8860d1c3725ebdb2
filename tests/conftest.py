import os

import pytest

from hairline.plans.workspace import Workspace
from hairline.runtime import build_session
from hairline.sources.files import Location
from tests.support.odd_rows import odd_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Shared Spark session. Its time zone has a large, fractional-hour UTC offset to expose time zone dependencies."""
    settings = {
        "spark.master": "local[3,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hairline-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tables():
    """Directory of the service's tables, with a few hundred images."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    """Tables with enough images to measure model accuracy."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small tables full of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Tables that are all empty except for the model registry."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), model_versions=odd_tables()["model_versions"]
    )


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, tmp_path / "output")


@pytest.fixture
def new_workspace(spark, tmp_path):
    return lambda name="workspace", **initial_data: Workspace(
        spark, str(tmp_path / name), **initial_data
    )
