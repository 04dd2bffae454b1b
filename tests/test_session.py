import time

import pytest

from feedcheck.session import (
    RUNTIME_DEFAULTS,
    apply_defaults,
    run_concurrently,
    temporary_settings,
)


def test_defaults_do_not_override_explicit_session_config(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    with temporary_settings(spark, {conf_key: "9m"}):
        assert apply_defaults(spark).conf.get(conf_key) == "9m"
    assert spark.conf.get(conf_key) == RUNTIME_DEFAULTS[conf_key]


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
