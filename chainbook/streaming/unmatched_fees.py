"""Fees charged to senders whose block, and with it the miner who earns them, has not arrived yet.

Transactions and blocks arrive in any order, repeated and however late.  Each
batch records the transactions that still lack their block and those that a
new block takes off the list, and adds the difference to the figures of their
day.  As everywhere in this package, a batch that runs again replaces what it
wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, fee_wei, utc_day, wei_to_ether
from chainbook.streaming.batch_log import BATCH, BatchLog
from chainbook.streaming.incremental import DAY, _days, first_arrivals, snapshot_logs, upsert_sums
from chainbook.streaming.jobs import SNAPSHOT_EVERY, part, run_until_caught_up, table_stream, tagged_union

TRANSACTION = "hash STRING, block_number BIGINT, block_timestamp TIMESTAMP, fee DECIMAL(38,0)"
FIGURES = ["transactions", "unmatched", "fees", "unmatched_fees"]


class FeeState:
    """Rows seen so far, changes to the list of unmatched transactions, and the figures per day."""

    def __init__(self, spark: SparkSession, root: str):
        def log(name, schema, day_column=None):
            return BatchLog(spark, os.path.join(root, name), schema, day_column)

        self.transactions = log("seen_transactions", f"{TRANSACTION}, {DAY} DATE", DAY)
        self.blocks = log("seen_blocks", f"number BIGINT, timestamp TIMESTAMP, {DAY} DATE", DAY)
        self.changes = log("unmatched_changes", f"{TRANSACTION}, matched BOOLEAN, {DAY} DATE", DAY)
        self.daily = log(
            "daily", "date DATE, transactions BIGINT, unmatched BIGINT, fees DECIMAL(38,0), unmatched_fees DECIMAL(38,0)"
        )


def _matches(transactions: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    same = (transactions.block_number == blocks.number) & (transactions.block_timestamp == blocks.timestamp)
    return transactions.join(blocks, same, how)


def _still_open(changes: DataFrame) -> DataFrame:
    return changes.where("not matched").join(changes.where("matched").select("hash"), "hash", "left_anti").drop(BATCH)


def fee_batch(state: FeeState, batch_id: int, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fold one batch in and return the figures of the days that it changes."""
    given = transactions.select(
        "hash", "block_number", "block_timestamp", F.coalesce(fee_wei(), F.lit(0)).cast(WEI).alias("fee"),
        utc_day("block_timestamp").alias(DAY),
    )
    new_transactions = first_arrivals(state.transactions, given, ["hash"], batch_id)
    new_blocks = first_arrivals(
        state.blocks, blocks.select("number", "timestamp", utc_day("timestamp").alias(DAY)), ["number"], batch_id
    )
    # A block and its transactions share their time, so only the days at hand are read.
    known_blocks = state.blocks.read(before=batch_id + 1, days=_days(new_transactions)).select("number", "timestamp")
    waiting = _still_open(state.changes.read(before=batch_id, days=_days(new_blocks)))
    opened = _matches(new_transactions, known_blocks, "left_anti").withColumn("matched", F.lit(False))
    closed = _matches(waiting.drop("matched"), new_blocks.select("number", "timestamp"), "left_semi").withColumn("matched", F.lit(True))
    names = [*new_transactions.columns[:4], "matched", DAY]
    changes = state.changes.write(opened.select(*names).unionByName(closed.select(*names)), batch_id)

    sign = F.when(F.col("matched"), -1).otherwise(1)
    nothing = F.lit(0).cast(WEI)
    parts = new_transactions.select(
        F.col(DAY).alias("date"), F.lit(1).alias("transactions"), F.lit(0).alias("unmatched"), F.col("fee").alias("fees"),
        nothing.alias("unmatched_fees"),
    ).unionByName(
        changes.select(
            F.col(DAY).alias("date"), F.lit(0).alias("transactions"), sign.alias("unmatched"), nothing.alias("fees"),
            (F.col("fee") * sign).cast(WEI).alias("unmatched_fees"),
        )
    )
    sums = [F.sum(name).cast("long" if name in ("transactions", "unmatched") else WEI).alias(name) for name in FIGURES]
    return upsert_sums(state.daily, parts.groupBy("date").agg(*sums), ["date"], FIGURES, batch_id)


def unmatched_transactions(state: FeeState) -> DataFrame:
    """``hash, block_number, block_timestamp, fee`` of every transaction whose block is still missing."""
    return _still_open(state.changes.read()).select("hash", "block_number", "block_timestamp", "fee")


def current_fees(state: FeeState) -> DataFrame:
    """``date, transactions, unmatched, fees_eth, unmatched_eth`` as of the last batch."""
    return state.daily.latest(["date"]).select(
        "date", "transactions", "unmatched", wei_to_ether("fees").alias("fees_eth"), wei_to_ether("unmatched_fees").alias("unmatched_eth")
    )


def keep_unmatched_fees(spark: SparkSession, paths: dict[str, str], state_root: str, checkpoint: str,
                        max_files: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Maintain the fees per day from the streams of transactions and blocks; a restart resumes after the last batch."""
    state = FeeState(spark, state_root)
    stream = tagged_union({
        "transactions": table_stream(spark, paths["eth_transactions"], "eth_transactions", max_files),
        "blocks": table_stream(spark, paths["eth_blocks"], "eth_blocks", max_files),
    })

    def process(batch: DataFrame, batch_id: int) -> None:
        fee_batch(state, batch_id, part(batch, "transactions"), part(batch, "blocks"))
        if snapshot_every > 0 and (batch_id + 1) % snapshot_every == 0:
            snapshot_logs(batch_id, (state.transactions, state.blocks), ((state.daily, ["date"]),))
            # Matched transactions leave the list for good.
            still_open = _still_open(state.changes.read(before=batch_id + 1, snapshots_before=batch_id))
            state.changes.snapshot(still_open, batch_id)

    run_until_caught_up(stream, process, checkpoint)
    return current_fees(state)
