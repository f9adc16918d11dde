"""Shared pytest fixtures."""

import pytest

from meterbook import Store, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.books import BillingDataBuilder
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Generated code is rarely reused in tests, so full JIT optimization would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A non-whole-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("meterbook tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def books(spark, tmp_path):
    return BillingDataBuilder(spark, tmp_path)


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def folders(spark, awkward, tmp_path_factory):
    empty_tables = write_tables(spark, tmp_path_factory.mktemp("empty"))
    return {
        "typical": data_folder("sf0.01"),
        "awkward": awkward.folder,
        "empty": empty_tables.folder,
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, restoring the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Simulate large tables: disable automatic broadcast joins and partition coalescing, and split skewed partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
