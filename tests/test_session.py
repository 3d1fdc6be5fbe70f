"""Tests for Spark session configuration and concurrent actions."""

import pytest

from rollbook import session
from rollbook.operators.joins import join_lookup


def test_requested_memory_is_applied_to_jvm_heap(spark):
    assert spark._jvm.Runtime.getRuntime().maxMemory() > 4 * 2**30


def test_defaults_do_not_override_explicit_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with session.temporary_settings(spark, {conf_key: "9"}):
        session.apply_defaults(spark)
        assert spark.conf.get(conf_key) == "9"
    session.apply_defaults(spark)
    assert spark.conf.get(conf_key) == session.SKEW_SETTINGS[conf_key]


def test_join_lookup_does_not_modify_session_config(spark):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    join_lookup(new_session.range(3), new_session.range(2), "id")
    assert new_session.conf.getAll == original_conf


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
