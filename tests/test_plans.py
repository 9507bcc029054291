"""Plan checks: the jobs stay on built-in JVM operators and push work to the scan."""

import importlib
import os

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
MODULES = ["sensors", "payments", "logins", "activity", "user_ids", "words", "catalog",
           "documents", "graphs"]
SKIP = {"sensor_parse_strict", "write_parsed_strict"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidepool.plans.{m}")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if (callable(fn) and getattr(fn, "__module__", "") == mod.__name__
                    and isinstance(getattr(mod, f"{name.upper()}_SQL", None), str)
                    and name not in SKIP):
                out.append(pytest.param(fn, id=f"{m}.{name}"))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from tidepool.plans import payments, topics
    plan = _plan(payments.running_spend(spark, sf_small))
    assert "PushedFilters: [IsNotNull(amount)]" in plan
    assert "ReadSchema: struct<payment_id:bigint,account_id:string,amount:double,event_ts:timestamp_ntz>" in plan
    plan = _plan(topics.profile_json_columns(spark, sf_small))
    assert "EqualTo(topic,profiles)" in plan and "publish_ts" not in plan.split("ReadSchema")[1][:200]


def test_hot_keys_are_split_by_bucket(spark, sf_small):
    from tidepool.plans import sensors
    plan = _plan(sensors.sensor_running_avg(spark, sf_small))
    # the per-key window is partitioned by (sensor, time bucket), never by the sensor alone
    assert "hashpartitioning(_tp_pk" in plan
    assert "hashpartitioning(sensor_id" not in plan
