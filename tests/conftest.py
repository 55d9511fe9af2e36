import os
from pathlib import Path

import pytest

from faultsift.session import build_session
from tests import odd_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "faultsift-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_data(odd_rows, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-data code paths on small inputs: many partitions, shuffle joins, salted keys."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "faultsift.hotKeyRows": "3",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
