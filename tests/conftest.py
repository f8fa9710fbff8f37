"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerfold.operators.timeline import TASK_ROWS_SETTING
from ledgerfold.session import build_session
from ledgerfold.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return an input folder of small tables that cover edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that small inputs exercise the hot-key code paths."""
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        yield
