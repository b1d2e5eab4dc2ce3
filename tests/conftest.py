import os
from pathlib import Path

import pytest

from hingeline import runtime
from hingeline.runtime import build_session
from tests.support.awkward import write_edge_case_data_set, write_empty_data_set
from tests.support.data import DataSet


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help="run the query tests on this data set: a folder name under TEST_DATA_DIR, a path, "
        "'awkward' or 'empty' (default: awkward, and sf0.01 if TEST_DATA_DIR is set)",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        external_data_sets = ["sf0.01"] if "TEST_DATA_DIR" in os.environ else []
        data_sets = metafunc.config.getoption("--data-set") or [
            *external_data_sets,
            "awkward",
        ]
        metafunc.parametrize("data", data_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Every training step calls the Python workers, and TCP adds about 20 ms to each call.
        "spark.python.unix.domain.socket.enabled": "true",
        # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return DataSet(write_edge_case_data_set(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return DataSet(write_empty_data_set(tmp_path_factory.mktemp("empty")))
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "project")


@pytest.fixture
def tiny_budget(monkeypatch):
    """Limit broadcasts to two 256-weight models to force the large-input code paths."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5000)
