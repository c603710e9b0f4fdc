"""Shared fixtures: the Spark session and the test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulbook.session import SETTINGS
from tests.dirty_tables import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory):
    """Write small tables with many nulls, duplicates, ties and orphaned foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write every table with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows to a new set of tables; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that tiny inputs span several tasks, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
