"""Checks against brute-force versions: graph algorithms, the hash sampler, approximate counts."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from chainbook.plans import queries
from tests.compare import duckdb_rows

EDGE_SQL = """
SELECT from_address, COALESCE(to_address, receipt_contract_address) AS target
FROM (SELECT DISTINCT * FROM eth_transactions)
WHERE from_address IS NOT NULL AND value > 0
"""


def _edges(data_dir):
    return duckdb_rows(EDGE_SQL, data_dir)[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_components_match_union_find(spark, tables):
    edges = _edges(tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        find(u)
        if v is not None:
            ru, rv = find(u), find(v)
            if ru != rv:
                parent[max(ru, rv)] = min(ru, rv)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r.address: r.component for r in queries.transfer_graph_components(spark, tables).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, tables):
    edges = _edges(tables)
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges if v is not None})
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for u, v in edges:
        if v is not None:
            weights[index[u], index[v]] += 1.0
    out = weights.sum(axis=1)
    dangling = out == 0
    transition = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=~dangling[:, None])
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (rank @ transition + rank[dangling].sum() / n)
        if np.abs(new - rank).max() < 1e-16:
            break
        rank = new
    got = {r.address: r.rank for r in queries.transfer_graph_pagerank(spark, tables).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[a] - rank[index[a]]) / rank[index[a]] for a in nodes)
    assert worst < 1e-6
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_approximate_active_addresses_within_three_percent(spark, tables):
    seen = defaultdict(set)
    for r in queries.ledger_postings(spark, tables).selectExpr("address", "to_date(block_timestamp) AS day").collect():
        seen[r.day].update({r.address} - {None})
    exact = {day: len(addresses) for day, addresses in seen.items()}
    got = {r.date: r.active_addresses for r in queries.daily_active_addresses_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, count in exact.items():
        if count <= 1000:
            assert got[day] == count
        else:
            assert abs(got[day] - count) <= 0.03 * count


def test_float_order_balances_stay_close_to_exact(spark, tables):
    exact = {(r.address, r.date): r.balance for r in queries.daily_balances(spark, tables).collect()}
    floats = {(r.address, r.date): r.balance for r in queries.daily_balances_float_order(spark, tables).collect()}
    # Rounding can only move rows whose exact balance is within rounding error of zero.
    for key in set(exact) ^ set(floats):
        assert abs(exact.get(key, floats.get(key))) < 1e-6
    for key in set(exact) & set(floats):
        assert floats[key] == pytest.approx(exact[key], rel=1e-9, abs=1e-6)


def test_fee_market_quantiles_are_observed_values_of_the_right_rank(spark, tables):
    rows = duckdb_rows(
        "SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS date, gas_price "
        "FROM (SELECT DISTINCT * FROM eth_transactions)",
        tables,
    )[1]
    prices = defaultdict(list)
    for day, price in rows:
        prices[day].append(price)
    got = queries.daily_fee_market(spark, tables).collect()
    assert {r.date for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.date])
        assert r.transactions == len(values)
        for q, value in ((0.5, r.median_gas_price), (0.9, r.p90_gas_price)):
            assert value in values
            below = sum(v < value for v in values)
            at_most = sum(v <= value for v in values)
            target = q * len(values)
            assert below - 1 <= target <= at_most + 1
