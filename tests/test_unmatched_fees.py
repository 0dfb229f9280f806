"""Live unmatched fees: blocks before, with and after their transactions, repeated batches and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest

from chainbook.plans import queries
from chainbook.sources.tables import table_path
from chainbook.streaming import unmatched_fees as fees


def expected_days(spark, data_dir) -> dict:
    """Figures per day from the batch reports."""
    days = defaultdict(lambda: [0, 0, 0, 0])
    for r in spark.read.parquet(table_path(data_dir, "eth_transactions")).select(
        "hash", "receipt_gas_used", "gas_price", fees.utc_day("block_timestamp").alias("date")
    ).distinct().collect():
        days[r.date][0] += 1
        days[r.date][2] += (r.receipt_gas_used or 0) * (r.gas_price or 0)
    for r in queries.unmatched_fee_transactions(spark, data_dir).withColumn("date", fees.utc_day("block_timestamp")).collect():
        days[r.date][1] += 1
        days[r.date][3] += int(r.fee or 0)
    return days


def assert_days(df, expected: dict) -> None:
    rows = df.collect()
    assert len(rows) == len(expected)
    for r in rows:
        count, unmatched, total, unpaid = expected[r.date]
        assert (r.transactions, r.unmatched) == (count, unmatched)
        assert (r.fees_eth, r.unmatched_eth) == pytest.approx((total * 1e-18, unpaid * 1e-18), rel=1e-12)


def test_late_blocks_take_transactions_off_the_list(spark, odd):
    transactions = spark.read.parquet(table_path(odd, "eth_transactions"))
    blocks = spark.read.parquet(table_path(odd, "eth_blocks"))
    state = fees.FeeState(spark, os.path.join(tempfile.mkdtemp(prefix="fees-"), "state"))
    early, late = blocks.where("number % 3 = 0"), blocks.where("number % 3 > 0")
    fees.fee_batch(state, 0, transactions.where("nonce % 2 = 0"), early)
    before = {r.hash for r in fees.unmatched_transactions(state).collect()}
    # The second batch fails half-way and runs again, with rows that came before.
    for _ in range(2):
        fees.fee_batch(state, 1, transactions, late.unionByName(early))
    left = {r.hash for r in fees.unmatched_transactions(state).collect()}
    assert left == {r.hash for r in queries.unmatched_fee_transactions(spark, odd).collect()}
    assert before - left
    assert_days(fees.current_fees(state), expected_days(spark, odd))


def test_stream_resumes_from_its_checkpoint(spark, odd):
    root = tempfile.mkdtemp(prefix="fee-stream-")
    paths = {name: os.path.join(root, name) for name in ("eth_transactions", "eth_blocks")}
    parts = {name: spark.read.parquet(table_path(odd, name)) for name in paths}
    run = lambda: fees.keep_unmatched_fees(spark, paths, f"{root}/state", f"{root}/checkpoint", snapshot_every=1)
    parts["eth_transactions"].write.parquet(paths["eth_transactions"])
    parts["eth_blocks"].where("number % 2 = 0").write.parquet(paths["eth_blocks"])
    run()
    parts["eth_blocks"].write.mode("append").parquet(paths["eth_blocks"])
    run()
    assert_days(run(), expected_days(spark, odd))
