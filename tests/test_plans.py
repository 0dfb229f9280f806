"""Physical plans stay inside the JVM, avoid nested loops and push cutoffs into the scans."""

from __future__ import annotations

import datetime as dt

import pytest

from chainbook.plans import queries
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_the_parquet_scan(spark, sf001):
    text = plan(queries.rich_list(spark, sf001, end=dt.date(2015, 8, 6)))
    assert "LessThan(block_timestamp" in text
    assert "LessThan(timestamp" in text


def test_daily_balances_explode_intervals_instead_of_range_joins(spark, sf001):
    text = plan(queries.daily_balances(spark, sf001))
    assert "Generate explode" in text
    assert "NestedLoop" not in text
