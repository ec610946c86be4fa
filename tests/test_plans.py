"""Plan checks: built-in jobs stay in the JVM, and scans prune and push down."""

from __future__ import annotations

import os
import time

import pytest

from tidemark.operators.scan import SHUFFLE_CLEANUP, cut_lineage
from tidemark.plans import common, event_windows, feeds, ingest, joins, keyed_state, layout, processing_windows, rolling, routing, words

#: Jobs whose logic is the user's own or a vectorised per-task helper run Python
#: on purpose; every other job must plan without a Python operator.
PYTHON_ON_PURPOSE = {
    "approx_window_top_n",
    "running_histogram",
    "increment_values",
    "custom_scalar_map",
}

MODULES = (event_windows, feeds, ingest, joins, keyed_state, layout, processing_windows, rolling, routing, words)
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _jobs():
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = fn.__code__
                if code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "data_dir"):
                    yield name, fn


JOBS = sorted(_jobs())


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [j for j in JOBS if j[0] not in PYTHON_ON_PURPOSE], ids=[j[0] for j in JOBS if j[0] not in PYTHON_ON_PURPOSE])
def test_builtin_jobs_plan_no_python(spark, tiny, name, job):
    plan = _plan(job(spark, tiny))
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(routing.filter_sensor(spark, tiny))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id," in plan
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,ts:bigint,vc:int,arrived_at:timestamp>" in plan
    plan = _plan(common.pump_strokes(spark, tiny))
    assert "ReadSchema: struct<line_id:bigint,landed_at:timestamp,value:string>" in plan
    plan = _plan(routing.project_sensor_ids(spark, tiny))
    assert "ReadSchema: struct<seq:bigint,sensor_id:string>" in plan


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_single_partition_only_for_chunk_totals(spark, tiny, name, job):
    """Row data never funnels into one partition: the only single-partition
    exchanges carry the per-chunk totals of a global arrival-order scan."""
    lines = _plan(job(spark, tiny)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_chunk" in lines[i + 1], line


def _shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles().mkString("\n").splitlines()
    return {os.path.basename(f) for f in files if os.path.basename(f).startswith("shuffle_")}


def test_written_steps_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    cut = cut_lineage(spark.range(1000).repartition(3, "id"))
    # Spark removes them in the background
    for _ in range(100):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert cut.count() == 1000


def test_sliding_arrival_windows_do_not_copy_readings(spark, sf001):
    """A reading copied into all its windows at once makes a task hold that many more groups."""
    plan = processing_windows.sliding_processing_counts(spark, sf001)._jdf.queryExecution().toString()
    assert "Expand" not in plan
