"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cubeloom import build_session
from tests.support import Record, member, version, write_extracts
from tests.unruly_cube import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a fractional-hour UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the generated cubes sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_rows() -> dict[str, list[Record]]:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def unruly(tmp_path_factory, unruly_rows) -> str:
    return write_extracts(tmp_path_factory.mktemp("unruly"), unruly_rows)


@pytest.fixture(scope="module", params=["generated", "unruly"])
def any_cube(request, test_data, unruly) -> str:
    """Parametrize a test over the largest generated cube and the dirty-data cube."""
    return unruly if request.param == "unruly" else str(test_data / "sf0.1")


@pytest.fixture
def extracts(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows as extracts. Default dimensions cover the standard base cell."""
    default_tables = {
        "dim_periode": [
            member(f"2025-{month:02d}", jours_ouvres=20.0) for month in range(1, 13)
        ],
        "dim_version_fpm": [version("2025-06")],
        "dim_imputation": [member("P1", forfait_regie="Régie")],
        "dim_organisation": [member("U1")],
        "dim_ressource": [member("R1")],
    }
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), default_tables | tables
    )


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
