"""A five-block chain small enough to work out every report by hand.

Amounts below are in ether; the tables hold wei.  Every transaction pays
gas_price 10^12 wei and uses fee * 10^6 gas, so its fee in ether is ``fee``.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import Row

from chainbook.operators import balances, chains, ledger
from chainbook.sources.tables import (
    CHAIN_BLOCKS_SCHEMA,
    ETH_BLOCKS_SCHEMA,
    ETH_TRACES_SCHEMA,
    ETH_TRANSACTIONS_SCHEMA,
    EthSources,
    source,
)

WEI = 10**18
START, END, AS_OF = dt.date(2015, 7, 30), dt.date(2015, 8, 2), dt.date(2015, 8, 3)


def ts(month, day, h, m, s):
    return dt.datetime(2015, month, day, h, m, s, tzinfo=dt.timezone.utc)


def wei(ether):
    return Decimal(int(Decimal(str(ether)) * WEI))


BLOCKS = [
    (1, ts(7, 30, 23, 59, 20), "M", 10, 0),
    (2, ts(7, 30, 23, 59, 40), "M", 20, 1),
    (3, ts(7, 31, 0, 0, 10), "N", 30, 2),
    (4, ts(7, 31, 0, 0, 20), "M", 90, 1),
    (5, ts(8, 2, 0, 0, 20), "N", 345600, 2),
]
BLOCK_TIME = {b[0]: b[1] for b in BLOCKS}
MINER = {b[0]: b[2] for b in BLOCKS}
# (hash, block, from, to, contract, value, fee)
TRANSACTIONS = [
    ("t1", 2, "A", "B", None, 10, 1),
    ("t2", 3, "A", None, "C", 5, 10),
    ("t3", 3, "B", "A", None, 7, 1),
    ("t4", 4, "B", "A", None, 8, 1),
    ("t5", 5, "A", "C", None, 0, 1),
    ("t6", 5, "X", "A", None, 2, 1),
]


def _row(schema: str, **values):
    names = [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", schema)]
    return Row(*names)(*[values.get(n) for n in names])


def chain_tables(spark, late_t1: bool = False):
    blocks = [
        _row(ETH_BLOCKS_SCHEMA, number=n, hash=f"h{n}", parent_hash=f"h{n - 1}", timestamp=t, miner=m,
             difficulty=Decimal(d * 10**9), transaction_count=c)
        for n, t, m, d, c in BLOCKS
    ]
    txs, traces = [], []
    for h, b, frm, to, contract, value, fee in TRANSACTIONS:
        when = BLOCK_TIME[b] + (dt.timedelta(seconds=1) if late_t1 and h == "t1" else dt.timedelta(0))
        txs.append(_row(ETH_TRANSACTIONS_SCHEMA, hash=h, block_number=b, block_timestamp=when, from_address=frm,
                        to_address=to, receipt_contract_address=contract, value=wei(value),
                        receipt_gas_used=fee * 10**6, gas_price=10**12))
        kind = "create" if contract else "call"
        traces.append(_row(ETH_TRACES_SCHEMA, trace_id=f"call_{h}", transaction_hash=h, block_number=b,
                           block_timestamp=BLOCK_TIME[b], from_address=frm, to_address=to or contract,
                           value=wei(value), trace_type=kind, call_type=None if contract else "call",
                           status=0 if h == "t3" else 1, subtraces=0))
    traces.append(_row(ETH_TRACES_SCHEMA, trace_id="genesis_A", block_number=0, block_timestamp=ts(7, 1, 0, 0, 0),
                       to_address="A", value=wei(100), trace_type="genesis", status=1, subtraces=0))
    for n, t, m, _, _ in BLOCKS:
        traces.append(_row(ETH_TRACES_SCHEMA, trace_id=f"reward_{n}", block_number=n, block_timestamp=t,
                           to_address=m, value=wei(5), trace_type="reward", reward_type="block", status=1,
                           subtraces=0))
    for i, (call_type, status) in enumerate([("delegatecall", 1), ("callcode", 1), ("staticcall", 1), ("call", None)]):
        traces.append(_row(ETH_TRACES_SCHEMA, trace_id=f"inner_{i}", transaction_hash="t6", block_number=5,
                           block_timestamp=BLOCK_TIME[5], from_address="C", to_address="B", value=wei(3),
                           trace_type="call", call_type=call_type, status=status, subtraces=0))
    return EthSources(
        traces=source(spark.createDataFrame(traces, ETH_TRACES_SCHEMA), "eth_traces"),
        transactions=source(spark.createDataFrame(txs, ETH_TRANSACTIONS_SCHEMA), "eth_transactions"),
        blocks=source(spark.createDataFrame(blocks, ETH_BLOCKS_SCHEMA), "eth_blocks"),
    )


@pytest.fixture(scope="module")
def chain(spark):
    return chain_tables(spark)


def d(month, day):
    return dt.date(2015, month, day)


def close(a, b):
    return a == pytest.approx(b, rel=1e-12, abs=1e-15)


def test_daily_balances(chain):
    rows = balances.daily_balances(chain, START, END, AS_OF).collect()
    got = {(r.address, r.date): r.balance for r in rows}
    expected = {
        "A": [89, 82, 82, 83], "B": [10, 0, 0, 0], "C": [None, 5, 5, 5],
        "M": [11, 17, 17, 17], "N": [None, 16, 16, 23],
    }
    want = {
        (a, d(7, 30) + dt.timedelta(days=i)): v
        for a, values in expected.items() for i, v in enumerate(values) if v is not None
    }
    assert len(rows) == 18
    assert set(got) == set(want)
    assert all(close(got[k], want[k]) for k in want)


def test_daily_balances_stop_before_as_of(chain):
    rows = balances.daily_balances(chain, START, END, d(8, 2)).collect()
    assert max(r.date for r in rows) == d(8, 1)


def test_rich_list_order_and_total(chain):
    rows = balances.rich_list(chain).collect()
    assert [r.address for r in rows] == ["A", "N", "M", "C", "B", "X"]
    assert [round(r.balance, 9) for r in rows] == [83, 23, 17, 5, 0, -3]


def test_rich_list_with_cutoff_reads_earlier_postings(chain):
    rows = {r.address: r.balance for r in balances.rich_list(chain, end=d(7, 31)).collect()}
    assert {k: round(v, 9) for k, v in rows.items()} == {"A": 82, "M": 17, "N": 16, "C": 5, "B": 0}


def test_fee_needs_matching_block_time(spark):
    late = chain_tables(spark, late_t1=True)
    rows = {r.address: round(r.balance, 9) for r in balances.rich_list(late).collect()}
    assert rows["A"] == 83 and rows["M"] == 16


def test_ledger_legs_cancel_when_every_transaction_has_its_block(chain):
    fees = ledger.miner_fee_postings(chain.transactions, chain.blocks).unionByName(
        ledger.sender_fee_postings(chain.transactions)
    )
    assert fees.agg({"value": "sum"}).first()[0] == 0


def test_cross_chain_report(spark):
    def blocks(rows):
        data = [
            _row(CHAIN_BLOCKS_SCHEMA, hash=f"{i}", number=i, timestamp=dt.datetime(2015, 7, day, 12, tzinfo=dt.timezone.utc)
                 if month == 7 else dt.datetime(2015, 8, day, 12, tzinfo=dt.timezone.utc), transaction_count=count)
            for i, (month, day, count) in enumerate(rows)
        ]
        return source(spark.createDataFrame(data, CHAIN_BLOCKS_SCHEMA), "btc_blocks")

    etc = [(7, 31, 1), (8, 1, 2), (8, 1, 3), (8, 3, 4), (8, 4, 6), (8, 5, None), (8, 6, 1)]
    btc = [(7, 31, 1), (8, 1, 10), (8, 2, 11), (8, 4, 12), (8, 5, 13), (8, 6, 2)]
    eth = [(7, 31, 1), (8, 1, 7), (8, 2, 8), (8, 3, 9), (8, 5, 1), (8, 6, 3)]
    empty = blocks([])
    tables = {"BTC": blocks(btc), "ETH": blocks(eth), "ETC": blocks(etc), "ZEC": empty, "DASH": empty,
              "BCH": empty, "LTC": empty}
    rows = chains.chain_daily_transactions(tables, as_of=d(8, 5), lookback_days=5).collect()
    got = [(r.day.date(), r.BTC, r.ETH, r.ETC, r.ZEC) for r in rows]
    assert got == [
        (d(8, 1), 10, 7, 5, None),
        (d(8, 4), 12, None, 6, None),
        (d(8, 5), 13, 1, None, None),
        (d(8, 6), 2, 3, 1, None),
    ]
