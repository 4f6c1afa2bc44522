import os
from pathlib import Path

import pytest

from seekerlens.session import get_session
from seekerlens.sources.warehouse import Warehouse
from tests import awkward_data


def samples(scale):
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(data_dir) / scale)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC and with DST to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic log of about 22,000 events and its related input tables."""
    return samples("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset 10x `sample_dir`, with enough users for holdout evaluation."""
    return samples("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), users=120, seed=7
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
