from __future__ import annotations

import os
from pathlib import Path

import pytest

from millrace.operators.common.skew import MIN_ROWS_SETTING
from millrace.session import build_session

PROJECT_ROOT = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, to expose time-zone-dependent results."""
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(PROJECT_ROOT), os.environ.get("PYTHONPATH")])
    )
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def eager_splitting(spark):
    """Treat even small groups as skewed, so that hot-key handling runs on test-sized data."""
    spark.conf.set(MIN_ROWS_SETTING, "0")
    yield
    spark.conf.unset(MIN_ROWS_SETTING)


@pytest.fixture
def written(spark):
    """Return a function that finds the latest directory written for a label under the shared checkpoint directory."""
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"), "millrace")
    return lambda label: max(
        shared_dir.glob(f"{label}-{'?' * 16}"), key=lambda path: path.stat().st_mtime_ns
    )


@pytest.fixture
def places(tmp_path):
    """Return a factory for job settings that put the ``progress`` checkpoint and named targets under ``tmp_path``."""
    return lambda *names: {name: str(tmp_path / name) for name in ("progress", *names)}
