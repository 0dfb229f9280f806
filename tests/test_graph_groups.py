"""Circles, cores, communities and twins of the transfer graph against plain versions."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import pytest

from chainbook.operators import circles, cores, twins
from chainbook.operators.graph import both_ways
from chainbook.plans import queries
from tests.compare import duckdb_rows

EDGE_SQL = """
SELECT from_address, COALESCE(to_address, receipt_contract_address), value
FROM (SELECT DISTINCT * FROM eth_transactions) WHERE from_address IS NOT NULL AND value > 0
"""


@pytest.fixture(scope="module", params=["odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain_circles(links: set) -> dict:
    """Circle of every node on one, by a depth-first search forwards and one backwards."""
    ahead, back = defaultdict(list), defaultdict(list)
    for a, b in links:
        ahead[a].append(b)
        back[b].append(a)
    order, seen = [], set()
    for first in sorted({x for link in links for x in link}):
        stack = [(first, iter(ahead[first]))] if first not in seen else []
        seen.add(first)
        while stack:
            node, rest = stack[-1]
            following = next((x for x in rest if x not in seen), None)
            if following is None:
                order.append(stack.pop()[0])
            else:
                seen.add(following)
                stack.append((following, iter(ahead[following])))
    found, taken = {}, set()
    for node in reversed(order):
        group, stack = set(), [node] if node not in taken else []
        while stack:
            at = stack.pop()
            if at not in taken:
                taken.add(at)
                group.add(at)
                stack += back[at]
        if len(group) > 1:
            found |= {x: min(group) for x in group}
    return found


def test_circles_match_depth_first_search(spark, tables):
    edges = [e for e in duckdb_rows(EDGE_SQL, tables)[1] if e[1] is not None and e[0] != e[1]]
    expected = plain_circles({(a, b) for a, b, _ in edges})
    sent = defaultdict(int)
    for a, b, value in edges:
        if a in expected and expected[a] == expected.get(b):
            sent[a] += int(value)
    rows = queries.transfer_circles(spark, tables).collect()
    assert {r.address: r.circle for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        assert r.sent_eth == pytest.approx(sent[r.address] * 1e-18, rel=1e-12)


def test_circles_of_random_graphs_stay_when_turned_round(spark):
    draw = random.Random(3)
    for size, count in ((14, 22), (5, 0)):
        links = {(a, b) for a, b in ((draw.randrange(size), draw.randrange(size)) for _ in range(count)) if a != b}
        table = spark.createDataFrame(sorted(links), "src long, dst long")
        found = {r.id: r.circle for r in circles.strong_components(table).collect()}
        turned = {r.id: r.circle for r in circles.strong_components(table.selectExpr("dst src", "src dst")).collect()}
        for result in (found, turned):
            groups = defaultdict(set)
            for node, circle in result.items():
                groups[circle].add(node)
            assert {x: min(group) for group in groups.values() for x in group} == plain_circles(links)


def plain_cores(links: set) -> dict:
    """Peel off the address with the fewest neighbours left, again and again."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found, deepest = {}, 0
    while near:
        node = min(near, key=lambda x: len(near[x]))
        deepest = max(deepest, len(near[node]))
        found[node] = deepest
        for other in near.pop(node):
            near[other].discard(node)
    return found


def test_cores_match_peeling(spark, tables):
    edges = duckdb_rows(EDGE_SQL, tables)[1]
    expected = {x: 0 for a, b, _ in edges for x in (a, b) if x is not None}
    expected |= plain_cores({(a, b) for a, b, _ in edges if b is not None and a != b})
    assert {r.address: r.core for r in queries.transfer_graph_core(spark, tables).collect()} == expected


def test_core_of_a_hub_with_a_clique(spark):
    links = {(0, leaf) for leaf in range(1, 400)} | set(itertools.combinations(range(1, 8), 2))
    table = both_ways(spark.createDataFrame(sorted(links), "src long, dst long"))
    assert {r.id: r.core for r in cores.core_numbers(table).collect()} == plain_cores(links)


def test_cores_are_not_copied_to_every_executor(spark):
    links = spark.createDataFrame([(0, 1), (1, 0)], "src long, dst long")
    values = spark.createDataFrame([(0, 1), (1, 1)], "id long, core long")
    joined = cores.neighbours_by_core(links, values)
    assert {tuple(r) for r in joined.collect()} == {(0, 1, 1), (1, 1, 1)}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_twins_find_the_most_similar_address(spark, tables):
    near = defaultdict(set)
    for a, b, _ in duckdb_rows(EDGE_SQL, tables)[1]:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    check_twins(near, {r.address: r for r in queries.counterparty_twins(spark, tables).collect()})


def check_twins(near: dict, found: dict, least: int = 3, similarity: float = 0.5) -> None:
    """Every row is exact, and at least nine in ten addresses with a match have one of their best."""
    rated = defaultdict(dict)
    for a, b in itertools.combinations([x for x in near if len(near[x]) >= least], 2):
        shared = len(near[a] & near[b])
        if shared and shared / len(near[a] | near[b]) >= similarity:
            rated[a][b] = rated[b][a] = shared / len(near[a] | near[b])
    for address, row in found.items():
        assert row["similarity"] == pytest.approx(rated[address][row["twin"]])
    best = sum(address in found and found[address]["similarity"] >= max(matches.values()) - 1e-9 for address, matches in rated.items())
    assert best >= 0.9 * len(rated)


def test_twins_of_planted_owners(spark):
    draw, near = random.Random(8), defaultdict(set)
    for owner in range(250):
        partners = {10_000 + draw.randrange(3000) for _ in range(draw.randint(4, 25))}
        for account in range(draw.randint(1, 4)):
            for partner in partners:
                if draw.random() < 0.85:
                    near[owner * 10 + account].add(partner)
                    near[partner].add(owner * 10 + account)
    # Many addresses that share three exchanges and differ in one partner of their own.
    for account in range(400):
        for partner in (90_001, 90_002, 90_003, 91_000 + account):
            near[80_000 + account].add(partner)
            near[partner].add(80_000 + account)
    links = spark.createDataFrame([(a, b) for a in near for b in near[a]], "src long, dst long")
    check_twins(near, {r.id: r for r in twins.most_similar(links, 3, 0.5).collect()})


def test_only_alike_addresses_are_paired(spark):
    partners = {owner: range(owner * 100, owner * 100 + 10) for owner in range(1, 60)}
    partners[60] = [*partners[1][:9], 7]
    links = spark.createDataFrame([(a, b) for a in partners for b in partners[a]], "src long, dst long")
    pairs = twins.neighbours_in_order(twins.signatures(links, 3), 0.5)
    assert [tuple(r) for r in pairs.collect()] == [(1, 60, 20)]


def test_signatures_leave_a_task_as_one_row(spark):
    links = spark.range(0, 20_000, 1, 8).selectExpr("id % 1000 src", "id dst")
    signed = twins.signatures(links, 3)
    assert signed.count() == 1000
    plan = signed._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(src" in plan


def plain_modularity(links: set, group: dict) -> float:
    size, inside = defaultdict(int), 0
    for a, b in links:
        size[group[a]] += 1
        size[group[b]] += 1
        inside += group[a] == group[b]
    return inside / len(links) - sum((s / (2 * len(links))) ** 2 for s in size.values())
