from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelake.sinks import catalog
from farelake.sources.database import Database
from farelake.storage import unique_name
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def tables(request: pytest.FixtureRequest, awkward_tables: str) -> str:
    """Return a folder of raw tables, parametrized over the supplied dataset and the small edge-case dataset."""
    return awkward_tables if request.param == "awkward" else data_folder(request.param)


@pytest.fixture
def schema(spark: SparkSession, tmp_path: Path) -> str:
    name = unique_name("test")
    catalog.create_schema(spark, name, str(tmp_path / "schema"))
    return name


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database embedded in the Spark session's JVM."""
    db = Database(
        spark, f"jdbc:derby:memory:{unique_name('test')};create=true", connections=3
    )
    db.create_schema("app")
    return db


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
