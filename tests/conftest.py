"""Fixtures for a shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os

import pytest

from barlytics.session import create_local_session
from tests.awkward import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any dependence on the session time zone.
    session = create_local_session(
        cores=4, **{"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
