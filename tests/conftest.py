"""Shared fixtures. The Spark session uses a non-UTC time zone to expose time zone dependencies."""

import pytest

from rollbook.session import build_session
from rollbook.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    session = build_session("rollbook tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
