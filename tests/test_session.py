"""Tests for Spark session defaults and concurrent actions."""

import time

import pytest

from costmill.session import SESSION_DEFAULTS, configure_session, run_concurrently
from costmill.sources.tables import read_table


def test_defaults_do_not_override_explicit_session_config(spark):
    explicit_key, *other_keys = SESSION_DEFAULTS
    session = spark.newSession()
    session.conf.set(explicit_key, "false")
    configure_session(session)
    assert session.conf.get(explicit_key) == "false"
    assert all(session.conf.get(key) == SESSION_DEFAULTS[key] for key in other_keys)


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    read_table(session, data_dir, "factory_master")
    assert all(session.conf.get(key, None) is None for key in SESSION_DEFAULTS)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed
