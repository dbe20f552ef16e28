import os
from pathlib import Path

import pytest

from reelwright.operators import skew
from reelwright.session import build_session
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import TABLE_NAMES, Dataset, read_rows, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of TEST_DATA_DIR as it is, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def films(request, data_root, tmp_path_factory) -> Dataset:
    """Return the sf0.001 dataset plus edge-case rows, or the unmodified dataset selected by --tables."""
    if dataset_name := request.config.getoption("--tables"):
        return Dataset(str(data_root / dataset_name))
    rows = {
        name: EDGE_CASE_ROWS[name] + read_rows(data_root / "sf0.001", name)
        for name in TABLE_NAMES
    }
    return write_dataset(tmp_path_factory.mktemp("films"), **rows)


@pytest.fixture(scope="session")
def many_films(request, data_root) -> Dataset:
    """Return a dataset large enough to train the models."""
    return Dataset(str(data_root / (request.config.getoption("--tables") or "sf0.01")))


@pytest.fixture(scope="session")
def no_films(tmp_path_factory) -> Dataset:
    return write_dataset(tmp_path_factory.mktemp("no-films"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-input code paths on small data: no auto-broadcast, many chunks, and hot-key splitting."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "TASK_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.01)
