"""Shared fixtures: the Spark session, the supplied datasets and small edge-case tables."""

import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.catalog import Namespace, create_scratch_namespace
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes one write fail, simulating a job interrupted just before it."""

    def inject_failure(method, table, occurrence=1):
        original, calls = getattr(Namespace, method), []

        def write_or_fail(self, name, *args):
            calls.append(name)
            if name == table and calls.count(table) == occurrence:
                raise RuntimeError("stopped for the test")
            return original(self, name, *args)

        monkeypatch.setattr(Namespace, method, write_or_fail)

    return inject_failure


@pytest.fixture
def namespace(spark):
    return create_scratch_namespace(spark, "test")


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
