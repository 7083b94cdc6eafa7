"""Shared pytest fixtures for the Spark session and capture datasets."""

import os
from pathlib import Path

import pytest

from chatgauge.session import build_session
from tests.awkward import EdgeCaseCapture, write_capture
from tests.build import StreamInputFolder


@pytest.fixture(scope="session")
def spark():
    # Generated classes run only briefly in tests, so limit the JIT to the fast C1 compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            # DST and a half-hour UTC offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Fail on codegen errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return lambda schema: StreamInputFolder(
        spark, tmp_path_factory.mktemp("inbox"), schema
    )


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_capture(
        tmp_path_factory.mktemp("awkward"), EdgeCaseCapture(3).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_capture(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def capture(request) -> str:
    return str(request.getfixturevalue(request.param))
