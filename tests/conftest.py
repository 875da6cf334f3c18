"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from closebook import cli
from closebook.queries import discover_queries
from closebook.session import build_session
from tests.made_up import create_data_dir, write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone is neither UTC nor Chicago; results must not depend on it."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("closebook-tests", "local[*]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the medium dataset, adding nulls, duplicate rows and duplicate keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_copy(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture
def report(spark, tmp_path_factory):
    """Run a report by name on a data directory containing only the given rows."""

    def run_report(name, **tables):
        return discover_queries()[name](
            spark, create_data_dir(tmp_path_factory.mktemp("rows"), **tables)
        )

    return run_report


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch, capsys):
    """Run a CLI command with the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_cli(command, *extra_args):
        cli.main(
            [arg.format(data=small_dir, out=tmp_path) for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    return run_cli
