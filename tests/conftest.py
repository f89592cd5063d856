"""Shared pytest fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from pairsift.session import build_session
from pairsift.sources.tables import SCHEMAS
from tests.awkward_rows import make_edge_case_rows
from tests.support import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Most code paths run only once in tests, so the JVM's optimising JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so joins are planned as for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_rows(data_root):
    """Return each table's rows at the smallest scale factor, followed by the handwritten edge-case rows."""
    edge_case_rows = make_edge_case_rows()
    return {
        name: read_rows(data_root / "sf0.001", name) + edge_case_rows[name]
        for name in SCHEMAS
    }


@pytest.fixture(scope="session")
def tables(table_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), table_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))
