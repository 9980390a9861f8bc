"""Physical plans: no Python UDFs or cross products anywhere; version reads prune partitions."""

import re

import pytest

from tributary.__main__ import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cross_products(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert [k for k in FORBIDDEN if k in plan] == []


def test_version_reads_prune_partitions(spark, small_dir):
    plan = _plan(JOBS["lake_customer_version_read"](spark, small_dir))
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert any("_version" in f for f in filters)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(JOBS["change_counts"](spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("timestampType" not in s for s in schemas)
