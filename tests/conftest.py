"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from draftlens.plans.warehouse import MART_TABLE
from draftlens.plans.workspace import Workspace
from draftlens.session import session_builder
from tests import league


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = (
        session_builder(local_cores=4)
        .appName("draftlens tests")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stopping_at(monkeypatch) -> Callable:
    """Return a context manager that simulates a process crash on the nth call of a method and asserts it occurs."""

    @contextmanager
    def inject_failure(target: object, method: str, call: int = 1) -> Iterator[None]:
        original = getattr(target, method)
        call_counter = count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, method, fail_on_nth_call)
            yield

    return inject_failure


@pytest.fixture
def workspace(spark, tmp_path) -> Iterator[Workspace]:
    """Yield an empty workspace and drop the mart table from the catalog on teardown."""
    yield Workspace(spark, str(tmp_path / "workspace"))
    spark.sql(f"DROP TABLE IF EXISTS {MART_TABLE}")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the generated tables at the scales sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory) -> str:
    """Write all tables of a small league dataset with many edge cases and return their directory."""
    return league.write(tmp_path_factory.mktemp("league"))
