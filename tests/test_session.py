from contextlib import ExitStack

import pytest

from starmill.session import default_settings, map_concurrently
from tests.support import configured

CONF_KEY = "spark.sql.files.minPartitionNum"


def test_default_settings_do_not_override_session_conf(spark):
    with configured(spark, {CONF_KEY: 3}):
        with default_settings(spark, {CONF_KEY: "8"}):
            assert spark.conf.get(CONF_KEY) == "3"
        assert spark.conf.get(CONF_KEY) == "3"


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(default_settings(spark, {CONF_KEY: "8"}))
    first.close()
    assert spark.conf.get(CONF_KEY) == "8"
    second.close()
    assert spark.conf.get(CONF_KEY, None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
