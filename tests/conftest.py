"""Shared fixtures for the Spark session and source data directories."""

import logging
import os
from pathlib import Path

import pytest

from finecast.session import build_session
from finecast.sources.scratch import CHECKPOINT_SETTING
from finecast.sources.workspace import Workspace
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_source

# On small datasets, code generation and expression tracing take longer than query execution.
_SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session("local[*]", _SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    logging.getLogger("finecast").setLevel(logging.INFO)
    return session


def _get_sample_data_path(scale_factor: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(data_dir) / scale_factor)


@pytest.fixture(scope="session")
def small_source():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def workspace(spark, output):
    return Workspace(spark, output)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
