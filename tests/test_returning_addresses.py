"""Returning and lost addresses from daily sketches against sets of addresses."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from chainbook.operators import activity
from chainbook.operators.balances import DEFAULT_START
from chainbook.plans import queries


def plain_periods(days: dict, length: int) -> dict:
    periods = defaultdict(set)
    for day, addresses in days.items():
        periods[(day - DEFAULT_START).days // length] |= addresses
    return {
        DEFAULT_START + dt.timedelta(days=n * length): (
            len(periods[n]), len(periods[n] & periods[n - 1]), len(periods[n - 1] - periods[n])
        )
        for n in range(min(periods), max(periods) + 1)
    }


def rows(df) -> dict:
    return {r.period_start: tuple(r)[1:] for r in df.collect()}


def test_large_periods_stay_within_three_percent_and_gaps_are_reported(spark):
    ranges = {0: (0, 90_000), 1: (60_000, 200_000), 3: (150_000, 160_000)}
    days = {DEFAULT_START + dt.timedelta(days=7 * n): set(range(*span)) for n, span in ranges.items()}
    parts = [
        spark.range(*ranges[n]).selectExpr("CAST(id AS STRING) address", f"DATE '{day}' date") for n, day in zip(ranges, days)
    ]
    table = parts[0].union(parts[1]).union(parts[2])
    sketches = table.groupBy("date").agg(activity.F.theta_sketch_agg("address", 15).alias("sketch"))
    found, expected = rows(activity.returning_addresses(sketches)), plain_periods(days, 7)
    assert found.keys() == expected.keys() and found[DEFAULT_START + dt.timedelta(days=14)][:2] == (0, 0)
    for day in expected:
        assert found[day] == pytest.approx(expected[day], abs=0.03 * 200_000)
