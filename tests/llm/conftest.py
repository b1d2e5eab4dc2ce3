import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hingeline.llm import frames


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def given(data_dir):
    """Return a function that loads a table from `data_dir` as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{data_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcast lookups and force salting even for small groups."""
    monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 2)
