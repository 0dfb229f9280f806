"""Age bands and dormancy from interval markers agree with counting daily balance rows one by one."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from chainbook.operators import balances as bal
from chainbook.operators.ledger import daily_net_flow, ledger_amounts
from chainbook.plans import queries
from chainbook.sources.tables import eth_sources

BANDS = ((0, 3), (3, 10), (10, 40), (40, None))


def _label(lower, upper):
    return f"{lower}-{upper}d" if upper is not None else f"{lower}d+"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    src = eth_sources(spark, data_dir)
    as_of = queries.day_after_newest_block(src.blocks.df)
    daily = [tuple(r) for r in bal.daily_balances_wei(src, as_of=as_of).select("address", "date", "balance").collect()]
    firsts = {}
    for r in daily_net_flow(ledger_amounts(src)).collect():
        firsts[r.address] = min(firsts.get(r.address, r.date), r.date)
    return src, as_of, daily, firsts


def test_age_bands_match_row_by_row_counts(setup):
    src, as_of, daily, firsts = setup
    expected = defaultdict(lambda: [0, 0])
    for address, date, balance in daily:
        age = (date - firsts[address]).days
        lower, upper = next((lo, up) for lo, up in BANDS if age >= lo and (up is None or age < up))
        cell = expected[(date, _label(lower, upper))]
        cell[0] += 1
        cell[1] += int(balance)
    got = {(r.date, r.age_band): (r.holders, r.ether)
           for r in bal.address_age_distribution(src, as_of=as_of, bands=BANDS).collect()}
    assert set(got) == set(expected)
    assert {band for _, band in got} == {_label(lo, up) for lo, up in BANDS}
    for key, (holders, wei) in expected.items():
        assert got[key][0] == holders
        assert got[key][1] == pytest.approx(wei * 1e-18, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("idle_days", [1, 7, 45])
def test_dormancy_matches_row_by_row_counts(setup, idle_days):
    src, as_of, daily, firsts = setup
    intervals = bal.ledger_intervals(src, as_of=as_of).collect()
    last_active = defaultdict(list)
    for r in intervals:
        last_active[r.address].append(r.date)
    expected = defaultdict(lambda: [0, 0])
    for address, date, balance in daily:
        active = max(d for d in last_active[address] if d <= date)
        if (date - active).days >= idle_days:
            cell = expected[date]
            cell[0] += 1
            cell[1] += int(balance)
    got = {r.date: (r.dormant_addresses, r.dormant_eth)
           for r in bal.dormant_balance_report(src, idle_days, as_of=as_of).collect()}
    assert set(got) == set(expected)
    for day, (count, wei) in expected.items():
        assert got[day][0] == count
        assert got[day][1] == pytest.approx(wei * 1e-18, rel=1e-9, abs=1e-12)
