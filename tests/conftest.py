"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_tables
from throngmeter.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Session in a time zone with a half-hour offset and DST, since results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Session with automatic broadcast joins disabled, to exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_dump(tmp_path_factory) -> str:
    """Directory containing the edge-case tables from :mod:`tests.odd_tables`."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=7))


@pytest.fixture(scope="session")
def empty_dump(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
