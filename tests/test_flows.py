"""Fund trails, ether age, wealth flows and load gaps against plain searches, queues and dictionaries."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from chainbook.operators import flows, quality
from chainbook.plans import queries
from chainbook.sources.tables import ETH_TRACES_SCHEMA, source
from tests.compare import duckdb_rows
from tests.test_hand_worked_chain import _row, chain_tables, wei

EFFECTIVE = "status = 1 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))"
MOVES = f"{EFFECTIVE} AND value > 0 AND from_address IS NOT NULL AND to_address IS NOT NULL"
END = dt.date(2015, 9, 18)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain_trails(moves: list[tuple], sources: set) -> dict:
    """Fewest transfers and earliest arrival by relaxing ``(payer, payee, position)`` again and again."""
    arrival, hops, k = {a: (-1, -1) for a in sources}, {a: 0 for a in sources}, 0
    while True:
        k += 1
        new = dict(arrival)
        for payer, payee, position in moves:
            if payer in arrival and position >= arrival[payer] and (payee not in new or position < new[payee]):
                new[payee] = position
                hops.setdefault(payee, k)
        if new == arrival:
            return {a: (hops[a], None if hops[a] == 0 else arrival[a][0]) for a in arrival}
        arrival = new


def test_fund_trails_match_plain_search(spark, tables):
    _, rows = duckdb_rows(
        f"SELECT DISTINCT from_address, to_address, block_number, COALESCE(transaction_index, -1) FROM eth_traces WHERE {MOVES}", tables
    )
    _, genesis = duckdb_rows("SELECT DISTINCT to_address FROM eth_traces WHERE trace_type = 'genesis' AND to_address IS NOT NULL", tables)
    moves = [(a, b, (block, index)) for a, b, block, index in rows]
    for chosen in (None, [max(moves)[0], "nobody"]):
        expected = plain_trails(moves, {g for g, in genesis} if chosen is None else set(chosen))
        found = queries.fund_flow_trace(spark, tables, chosen).collect()
        assert {r.address: (r.hops, r.first_block) for r in found} == expected
        assert len(found) == len(expected)


def test_fund_trails_over_cycles_and_transfers_of_one_transaction(spark):
    draw = random.Random(5)
    for trial in range(6):
        moves = [(draw.choice("ABCDEFGH"), draw.choice("ABCDEFGH"), (draw.randint(1, 4), draw.choice([-1, 0, 1]))) for _ in range(25)]
        rows = [
            _row(ETH_TRACES_SCHEMA, trace_id=str(i), from_address=a, to_address=b, value=wei(1), status=1, trace_type="call",
                 block_number=block, transaction_index=None if index < 0 else index)
            for i, (a, b, (block, index)) in enumerate(moves)
        ]
        traces = source(spark.createDataFrame(rows, ETH_TRACES_SCHEMA), "eth_traces")
        found = flows.fund_flow_trace(traces, spark.createDataFrame([("A",), ("A",)], "address string")).collect()
        assert sorted((r.address, (r.hops, r.first_block)) for r in found) == sorted(plain_trails(moves, {"A"}).items())


@pytest.mark.parametrize("end", [None, END])
def test_spent_ether_age_matches_a_queue_per_address(spark, tables, end):
    by_address = defaultdict(list)
    for r in queries.daily_net_flow(spark, tables, end).collect():
        by_address[r.address].append((r.date, int(r.value or 0)))
    spent, ages = defaultdict(int), defaultdict(int)
    for rows in by_address.values():
        lots, owed = deque(), 0
        for day, value in sorted(rows):
            if value > 0:
                # What was given out before it was taken in is settled first, at age 0.
                settled = min(owed, value)
                owed -= settled
                if value > settled:
                    lots.append([day, value - settled])
            spent[day] += max(0, -value)
            need = max(0, -value)
            while need and lots:
                part = min(need, lots[0][1])
                ages[day] += part * (day - lots[0][0]).days
                need -= part
                lots[0][1] -= part
                if not lots[0][1]:
                    lots.popleft()
            owed += need
    expected = {day: (wei_sum, ages[day]) for day, wei_sum in spent.items() if wei_sum}
    found = {r.date: r for r in queries.spent_ether_age(spark, tables, end).collect()}
    assert set(found) == set(expected)
    for day, (wei_sum, age) in expected.items():
        assert found[day].spent_eth == pytest.approx(wei_sum * 1e-18, rel=1e-12)
        assert found[day].ether_days == pytest.approx(age * 1e-18, rel=1e-12)
        assert found[day].mean_age_days == pytest.approx(float(Fraction(age, wei_sum)), rel=1e-9)


@pytest.mark.parametrize("end", [None, END])
def test_wealth_flow_matches_balances_kept_in_a_dictionary(spark, tables, end):
    flows_by_day = defaultdict(list)
    for r in queries.daily_net_flow(spark, tables, end).collect():
        flows_by_day[r.date].append((r.address, int(r.value or 0)))
    bound = "" if end is None else f"AND CAST(block_timestamp AS DATE) <= DATE '{end}'"
    _, moves = duckdb_rows(
        f"SELECT DISTINCT trace_id, CAST(block_timestamp AS DATE), from_address, to_address, value FROM eth_traces "
        f"WHERE {MOVES} AND from_address <> to_address {bound}", tables
    )
    moves_by_day, balance, expected = defaultdict(list), defaultdict(int), {}
    for _, day, payer, payee, value in moves:
        moves_by_day[day].append((payer, payee, int(value)))
    for day in sorted(set(flows_by_day) | set(moves_by_day)):
        sums = [0, 0, 0]
        for payer, payee, value in moves_by_day.get(day, []):
            sums[0 if balance[payee] > balance[payer] else 1 if balance[payee] < balance[payer] else 2] += value
        if day in moves_by_day:
            expected[day] = (len(moves_by_day[day]), *sums)
        for address, value in flows_by_day[day]:
            balance[address] += value
    found = {r.date: tuple(r)[1:] for r in queries.wealth_flow_daily(spark, tables, end).collect()}
    assert set(found) == set(expected)
    for day, (count, *sums) in expected.items():
        assert found[day][0] == count
        assert found[day][1:] == pytest.approx([s * 1e-18 for s in sums], rel=1e-12)


def test_load_completeness_matches_sets_of_hashes(spark, tables):
    _, blocks = duckdb_rows("SELECT DISTINCT number, CAST(timestamp AS DATE), transaction_count FROM eth_blocks", tables)
    _, txs = duckdb_rows("SELECT DISTINCT hash, CAST(block_timestamp AS DATE) FROM eth_transactions", tables)
    _, traces = duckdb_rows("SELECT DISTINCT trace_id, CAST(block_timestamp AS DATE), transaction_hash FROM eth_traces", tables)
    stored, traced = {h for h, _ in txs}, {h for _, _, h in traces}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for _, day, count in blocks:
        expected[day][0] += count or 0
    for h, day in txs:
        expected[day][1] += 1
        expected[day][2] += h not in traced
    for _, day, h in traces:
        expected[day][3] += h is not None and h not in stored
    found = {r.date: list(r)[1:] for r in queries.load_completeness_daily(spark, tables).collect()}
    assert found == dict(expected)


def test_days_with_rewards_alone_are_reported(spark):
    found = {r.date: tuple(r)[1:] for r in quality.load_completeness_daily(chain_tables(spark)).collect()}
    assert found == {
        dt.date(2015, 7, 1): (0, 0, 0, 0), dt.date(2015, 7, 30): (1, 1, 0, 0),
        dt.date(2015, 7, 31): (3, 3, 0, 0), dt.date(2015, 8, 2): (2, 2, 0, 0),
    }
