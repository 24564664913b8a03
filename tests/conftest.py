"""Fixtures for the shared Spark session, sample data folders and synthetic edge-case tables."""

import os
from contextlib import ExitStack

import pytest

from kilocast import Outputs, build_session
from kilocast.limits import BROADCAST_ROWS, MEMORY_ROWS, SLICE_ROWS
from tests import awkward
from tests.support import override_setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture(scope="class")
def as_if_huge(spark):
    """Lower all size thresholds so that a few hundred rows exercise the large-scale code paths."""
    with ExitStack() as stack:
        for limit, max_rows in (
            (SLICE_ROWS, 40),
            (BROADCAST_ROWS, 3),
            (MEMORY_ROWS, 100),
        ):
            stack.enter_context(override_setting(spark, limit.key, max_rows))
        stack.enter_context(
            override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1)
        )
        yield
