"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.tables import SCHEMAS
from tests.support.folders import make_arrow_table, write_tables
from tests.support.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables, which contain a typical share of dirty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.01.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory with a few hand-written rows per table, nearly all of them edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )
