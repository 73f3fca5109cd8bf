"""Shared Spark session and data directory fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from quaydesk.session import RECOMMENDED_SETTINGS, build_session
from quaydesk.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.running import scattering


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Configure the session so that small inputs exercise the code paths used on a large cluster."""
    with scattering(spark):
        yield spark


@pytest.fixture(scope="session")
def default_session(spark):
    """Return a session with all of the library's recommended SQL settings reset to Spark's defaults."""
    session = spark.newSession()
    for key in RECOMMENDED_SETTINGS:
        if key.startswith("spark.sql."):
            session.conf.unset(key)
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at(monkeypatch):
    """``with stop_at(target, "method"):`` injects a failure into that method and asserts that the block raises it."""

    def raise_interrupted(*_args, **_kwargs):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure(target, method: str):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method, raise_interrupted)
            yield

    return inject_failure
