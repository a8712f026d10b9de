import os
from pathlib import Path

import pytest

from rollbook.core import files
from rollbook.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to simulate task retries on a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def start_new_run(monkeypatch):
    """Return a callable that simulates a restart by clearing the record of created folders."""
    return lambda: monkeypatch.setattr(files, "_own_folders", set())


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.DATES)


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hostile")
    return awkward.write_tables(
        output_dir, awkward.DATES, values=awkward.ADVERSARIAL_VALUES
    )


@pytest.fixture(scope="session")
def many_dates_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("many_dates"), awkward.MANY_DATES
    )


@pytest.fixture(scope="session")
def one_date_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("one_date"), awkward.DATES[:1])


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), [])
