"""Shared fixtures for the Spark session and the source datasets."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from beatbook import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_source_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # A single JVM runs all tasks, and a load writes several tables concurrently.
    "spark.driver.memory": "6g",
    # A time zone with daylight saving time exposes any calculation that depends on the session time zone.
    "spark.sql.session.timeZone": "Europe/London",
    # On small inputs, code generation takes far longer than running the stage.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def nothing_broadcast(settings):
    """Disable automatic broadcast joins so that jobs take the same path as with large tables on a cluster."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_exports():
    """Realistic exports of about 24,000 crimes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory):
    """Edge-case exports of a few hundred crimes with many nulls, ties, duplicates and malformed strings."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})
