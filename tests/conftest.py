"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from millrace.session import build_session
from millrace.sources.datasets import SCHEMAS
from tests.awkward_data import write_edge_case_datasets
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and an April DST transition expose session time zone dependencies.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_datasets(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_dataset(output_dir, name, [])
    return output_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")
