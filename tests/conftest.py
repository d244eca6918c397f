"""Shared Spark session and data directory fixtures.

Plans are tested against a generated edge-case dataset. Tests that use ``any_data_dir`` also run
on ``sf0.001`` under ``TEST_DATA_DIR``. Pass ``--data-folder NAME`` to run every plan on that
subdirectory of ``TEST_DATA_DIR`` instead.
"""

import os
from pathlib import Path

import pytest

from servocast.session import build_session
from tests.support.awkward_data import write_edge_case_dataset

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data-folder",
        action="append",
        help="check the plans on this folder of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    selected_folders = metafunc.config.getoption("--data-folder", None)
    for fixture, default in {
        "data_dir": [EDGE_CASE_DATASET],
        "any_data_dir": [EDGE_CASE_DATASET, "sf0.001"],
    }.items():
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(fixture, selected_folders or default, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a non-UTC time zone that uses multiple partitions even for tiny inputs."""
    settings = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # On tiny inputs, runtime is dominated by compilation, explain output and checksum file writes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Start workers in a directory where the package is not importable, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("servocast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


def _get_data_dir(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def data_dir(request):
    return _get_data_dir(request)


@pytest.fixture
def any_data_dir(request):
    return _get_data_dir(request)
