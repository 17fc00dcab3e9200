"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from sellerlake.operators import joins, pairs, ranking
from sellerlake.session import build_session
from sellerlake.sinks.warehouse import Warehouse
from tests.support.dirt import write_dirty_copy
from tests.support.landing import LandingBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(data_dir, tmp_path_factory):
    """Copy the smallest dataset, injecting edge-case values, duplicate keys and unusual file names."""
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_copy(data_dir / "sf0.001", folder, seed=7)
    return str(folder)


@pytest.fixture
def landing(tmp_path):
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark, monkeypatch):
    """Run a test twice: with default thresholds, and with low ones that force the large-data code paths."""
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "BLOCK_ROWS", 3)
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 5)
        monkeypatch.setattr(pairs, "SMALL_BASKET", 4)
        spark.conf.set(coalesce_conf_key, "false")
    yield
    spark.conf.unset(coalesce_conf_key)
