"""Plan checks: built-in jobs stay on the JVM, and no window runs over all rows in one task."""

import inspect
import os
import re

import pytest

from tallyfeed.plans import analyses, batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
USER_HOOKS = {"udf_map", "udf_keyed_reduce", "udf_group_reduce"}
# Spark has no strict JSON parser, so messages are parsed in Python.
PYTHON_PARSED = {"typed_messages", "daily_tag_trends"}

JOBS = {name: fn for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")}
JOBS["click_analysis"] = analyses.click_analysis
JOBS["cab_trip_analysis"] = analyses.cab_trip_analysis

# The first argument of a window spec is a partition key, or, when the window
# has none, the first sort key (which ends in its sort direction).
SPEC = re.compile(r"windowspecdefinition\(([^,]*)")
SORT_KEY = ("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST", "DESC NULLS LAST")


def unpartitioned_windows(plan: str) -> list[str]:
    """Sort keys of every window in ``plan`` that has no partition key."""
    return [first for first in SPEC.findall(plan) if first.strip().endswith(SORT_KEY)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_side_and_partitioned(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.01")))
    if name not in USER_HOOKS | PYTHON_PARSED:
        assert not [n for n in PYTHON_NODES if n in plan], plan
    for first in unpartitioned_windows(plan):
        # Only the small per-chunk table may be ordered globally.
        assert first.startswith("_scan_chunk"), first


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(batch.prefix_line_count(spark, root))
    assert "StringStartsWith(value,n)" in plan and "ReadSchema: struct<value:string>" in plan
    plan = _plan(batch.running_min(spark, root))
    assert "ReadSchema: struct<seq:bigint,month:string,qty:int>" in plan
    assert "IsNotNull(qty)" in plan


def test_lines_are_split_once_for_both_tokens(spark, data_dir):
    plan = _plan(batch.first_two_tokens(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("ELSE split(") == 1, plan


def test_unpartitioned_windows_are_detected():
    plan = ("Window [max(x#1) windowspecdefinition(_scan_chunk#2L ASC NULLS FIRST, frame) AS m#3], "
            "[_scan_chunk#2L ASC NULLS FIRST]\n"
            "Window [count(1) windowspecdefinition(name#5, seq#6L ASC NULLS FIRST, frame) AS n#7]")
    assert unpartitioned_windows(plan) == ["_scan_chunk#2L ASC NULLS FIRST"]
