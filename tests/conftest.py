import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from hostgraph.session import build_session

    scratch = tempfile.mkdtemp(prefix="hostgraph-tests-")
    session = build_session(
        "local[4]",
        app_name="hostgraph-tests",
        shuffle_partitions=8,
        extra={
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": str(Path(scratch) / "checkpoints"),
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="hostgraph-run-")
