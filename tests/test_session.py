"""Tests for concurrent execution and temporary Spark config overrides."""

import time
from threading import Barrier

import pytest

from haulbook.session import cap_size_settings, run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("desk")

    sc.setLocalProperty("desk", "billing")
    try:
        results = run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5))
    finally:
        sc.setLocalProperty("desk", None)
    assert results == [(3, "billing"), (5, "billing")]


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]


@pytest.mark.parametrize(
    "given, inside", [(None, "4096"), ("1GB", "4096"), ("2k", "2k"), ("-1", "-1")]
)
def test_size_setting_is_only_lowered_and_is_restored_on_exit(
    spark, configure, given, inside
):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    configure({config_key: given} if given else {})
    with pytest.raises(ConnectionError), cap_size_settings(spark, 4096, config_key):
        assert spark.conf.get(config_key) == inside
        raise ConnectionError
    assert spark.conf.get(config_key, None) == given
