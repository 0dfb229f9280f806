"""Each stage of the ledger and of the block statistics, worked out by hand.

The chain is that of ``test_hand_worked_chain`` with every row stored twice, a
transaction without a sender and a trace without an amount.
"""

from __future__ import annotations

from collections import Counter

import pytest

from chainbook.operators import balances, chains, ledger
from chainbook.sources.tables import CHAIN_BLOCKS_SCHEMA, ETH_TRACES_SCHEMA, ETH_TRANSACTIONS_SCHEMA, EthSources, source
from tests.test_hand_worked_chain import AS_OF, BLOCK_TIME, _row, chain_tables, d, ts, wei

# (address, change in ether) per day; Z takes part without an amount, None pays a fee.
FLOWS = {
    d(7, 1): {"A": 100},
    d(7, 30): {"A": -11, "B": 10, "M": 11},
    d(7, 31): {"A": -7, "B": -10, "C": 5, "M": 6, "N": 16},
    d(8, 2): {"A": 1, "C": 0, "N": 9, "X": -3, "Z": None, None: -2},
}
# (address, first day, balance, day after)
INTERVALS = [
    ("A", d(7, 1), 100, d(7, 30)), ("A", d(7, 30), 89, d(7, 31)), ("A", d(7, 31), 82, d(8, 2)), ("A", d(8, 2), 83, AS_OF),
    ("B", d(7, 30), 10, d(7, 31)), ("B", d(7, 31), 0, AS_OF),
    ("C", d(7, 31), 5, d(8, 2)), ("C", d(8, 2), 5, AS_OF),
    ("M", d(7, 30), 11, d(7, 31)), ("M", d(7, 31), 17, AS_OF),
    ("N", d(7, 31), 16, d(8, 2)), ("N", d(8, 2), 25, AS_OF),
    ("X", d(8, 2), -3, AS_OF), ("Z", d(8, 2), None, AS_OF), (None, d(8, 2), -2, AS_OF),
]


def ether(value):
    return None if value is None else float(value) / 1e18


@pytest.fixture(scope="module")
def chain(spark):
    tables = chain_tables(spark)
    payment = _row(ETH_TRANSACTIONS_SCHEMA, hash="t7", block_number=5, block_timestamp=BLOCK_TIME[5], to_address="A", value=wei(0),
                   receipt_gas_used=2 * 10**6, gas_price=10**12)
    frame = _row(ETH_TRACES_SCHEMA, trace_id="call_t8", block_number=5, block_timestamp=BLOCK_TIME[5], to_address="Z",
                 trace_type="call", call_type="call", status=1)
    transactions = tables.transactions.df.unionByName(spark.createDataFrame([payment], ETH_TRANSACTIONS_SCHEMA))
    traces = tables.traces.df.unionByName(spark.createDataFrame([frame], ETH_TRACES_SCHEMA))
    twice = lambda df, name: source(df.unionByName(df), name)
    return EthSources(twice(traces, "eth_traces"), twice(transactions, "eth_transactions"), twice(tables.blocks.df, "eth_blocks"))


def test_ledger_postings(chain):
    expected = Counter([
        ("A", 100, 0), ("M", 5, 1), ("M", 5, 2), ("N", 5, 3), ("M", 5, 4), ("N", 5, 5),
        ("A", -10, 2), ("B", 10, 2), ("A", -5, 3), ("C", 5, 3), ("B", -8, 4), ("A", 8, 4),
        ("A", 0, 5), ("C", 0, 5), ("X", -2, 5), ("A", 2, 5), ("Z", None, 5),
        ("A", -1, 2), ("A", -10, 3), ("B", -1, 3), ("B", -1, 4), ("A", -1, 5), ("X", -1, 5), (None, -2, 5),
        ("M", 1, 2), ("N", 11, 3), ("M", 1, 4), ("N", 4, 5),
    ])
    times = {0: ts(7, 1, 0, 0, 0), **BLOCK_TIME}
    blocks = {time.timestamp(): number for number, time in times.items()}
    rows = ledger.ledger_postings(chain).selectExpr("address", "value", "unix_timestamp(block_timestamp) t").collect()
    assert Counter((r.address, ether(r.value), blocks[r.t]) for r in rows) == expected


def test_daily_net_flow(chain):
    rows = ledger.daily_net_flow(ledger.ledger_amounts(chain)).collect()
    assert len(rows) == sum(map(len, FLOWS.values()))
    assert all(ether(r.value) == FLOWS[r.date][r.address] for r in rows)


def test_balance_intervals(chain):
    rows = balances.ledger_intervals(chain, None, AS_OF).collect()
    assert Counter((r.address, r.date, ether(r.balance), r.next_date) for r in rows) == Counter(INTERVALS)


def test_chain_alignment(spark):
    def table(rows):
        made = [_row(CHAIN_BLOCKS_SCHEMA, hash=str(i), number=i, timestamp=ts(8, day, 12, 0, 0), transaction_count=count)
                for i, (day, count) in enumerate(rows)]
        return source(spark.createDataFrame(made * 2, CHAIN_BLOCKS_SCHEMA), "btc_blocks")

    given = {"ETC": [(1, 2), (1, 3), (2, None), (4, 1)], "BTC": [(1, 7), (3, 9)], "ZEC": [(2, None)]}
    tables = {name: table(given.get(name, [])) for name in ("BTC", "ETH", "ETC", "ZEC", "DASH", "BCH", "LTC")}
    rows = chains.chain_alignment(tables).orderBy("day").collect()
    assert [(r.day.day, r.ETC, r.BTC, r.btc_present, r.ZEC, r.zec_present) for r in rows] == [
        (1, 5, 7, True, None, False), (2, None, None, False, None, True), (4, 1, None, False, None, False),
    ]
