"""Small ledgers, made up for these tests, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chainbook.operators import activity, balances
from chainbook.sources.tables import SourceTable

TRACE = (
    "trace_id string, transaction_hash string, block_number long, block_timestamp timestamp, from_address string, "
    "to_address string, value decimal(38,0), trace_type string, call_type string, status long"
)
TX = (
    "hash string, block_number long, block_timestamp timestamp, from_address string, to_address string, "
    "receipt_contract_address string, value decimal(38,0), gas_price long, receipt_gas_used long"
)
BLOCK = "number long, hash string, timestamp timestamp, miner string, difficulty decimal(38,0)"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2015, 8, day, hour)


def trace(number: int, day: int, payer, payee, value: int):
    return (f"t{number}", f"h{number}", number, at(day), payer, payee, Decimal(value), "call", "call", 1)


def test_first_funding_skips_calls_without_ether(spark):
    rows = [trace(1, 1, "caller", "x", 0), trace(2, 2, "payer", "x", 5), trace(3, 3, "later", "x", 7)]
    traces = SourceTable(spark.createDataFrame(rows, TRACE), "trace_id", "block_timestamp")
    found = activity.address_first_funding(traces).collect()
    assert [(r["address"], r["funder"]) for r in found] == [("x", "payer")]


def test_address_sketch_is_exact_on_small_days_and_close_on_large_ones(spark, monkeypatch):
    small = spark.range(1000).select(F.lit(at(1)).alias("block_timestamp"), F.col("id").cast("string").alias("address"))
    large = spark.range(100_000).select(F.lit(at(2)).alias("block_timestamp"), F.col("id").cast("string").alias("address"))
    nobody = spark.range(1).select(F.lit(at(1)).alias("block_timestamp"), F.lit(None).cast("string").alias("address"))
    monkeypatch.setattr(balances, "ledger_amounts", lambda sources, end: small.union(small).union(large).union(nobody))
    found = {r["date"].day: r["active_addresses"] for r in balances.daily_active_addresses_approx(None).collect()}
    assert found[1] == 1000 and abs(found[2] - 100_000) <= 3000
