import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from nightledger.session import build_session
from nightledger.sources import scratch
from nightledger.sources.store import Store
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def scratch_in_use(monkeypatch, tmp_path_factory):
    """Give the test an isolated scratch directory and return a function that lists its contents."""
    root = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(scratch, "_shared_root", lambda _spark: str(root))
    return lambda: list(root.iterdir())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_export():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})
