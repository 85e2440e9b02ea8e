import os
from pathlib import Path

import pytest

from tallyhouse.plans.warehouse.build import rebuild_warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import Source
from tests.support.samples import (
    make_edge_case_contest,
    make_small_contest,
    make_worked_example_contest,
)
from tests.support.tables import write_source
from tests.support.warehouses import read_warehouse_contents


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_source(tmp_path_factory):
    """Return a factory that writes the given tables to a new source directory, leaving all other tables empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def small_source(make_source):
    return make_source(**make_small_contest())


@pytest.fixture(scope="session")
def worked_source(make_source):
    return make_source(**make_worked_example_contest())


@pytest.fixture(scope="session")
def odd_source(make_source):
    return make_source(**make_edge_case_contest())


@pytest.fixture(scope="session")
def empty_source(make_source):
    return make_source()


@pytest.fixture(scope="session")
def sample_source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_warehouse(spark, small_source, tmp_path_factory):
    """Return the path of a shared warehouse built from the small contest. Tests must treat it as read-only."""
    return rebuild_warehouse(
        Source(spark, small_source), str(tmp_path_factory.mktemp("warehouse"))
    ).path


@pytest.fixture(scope="session")
def rebuilt(spark, make_source):
    """Return a function that builds a warehouse from scratch from the given tables and returns its contents."""

    def build(tables, tariff=None):
        return read_warehouse_contents(
            spark,
            rebuild_warehouse(
                Source(spark, make_source(**tables)), None, tariff=tariff
            ).path,
        )

    return build


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
