"""The double-entry ledger: signed postings ``(address, value, block_timestamp)`` in wei.

Four kinds of posting make up the ledger:

* an effective trace credits its value to its payee (inflow) and
* debits it from its payer (outflow), each leg checking only its own address,
  so a trace without a payer creates ether;
* every transaction debits its fee from its sender, null sender included;
* the miner of the block matching the transaction's number *and* timestamp is
  credited the whole fee.  An unmatched transaction is charged and nobody is
  paid.

Amounts stay exact ``decimal(38,0)`` wei through every stage; conversion to
ether happens once, in the final projection of a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, effective_trace, fee_wei, utc_day
from chainbook.sources.tables import EthSources, SourceTable

POSTING_COLUMNS = ("address", "value", "block_timestamp")


def inflow_postings(traces: SourceTable, end=None) -> DataFrame:
    """``+value`` to the non-null payee of every effective trace."""
    return traces.rows(
        [F.col("to_address").alias("address"), F.col("value").cast(WEI).alias("value"), "block_timestamp"],
        where=effective_trace() & F.col("to_address").isNotNull(),
        end=end,
    )


def outflow_postings(traces: SourceTable, end=None) -> DataFrame:
    """``-value`` from the non-null payer of every effective trace."""
    return traces.rows(
        [F.col("from_address").alias("address"), (-F.col("value")).cast(WEI).alias("value"), "block_timestamp"],
        where=effective_trace() & F.col("from_address").isNotNull(),
        end=end,
    )


def trace_postings(traces: SourceTable, end=None) -> DataFrame:
    """Inflow and outflow legs of the effective traces from a single scan.

    Equal to ``inflow_postings`` union ``outflow_postings``, but each trace is
    read and de-duplicated once and emits its two legs with ``explode``.
    """
    effective = traces.rows(
        ["from_address", "to_address", F.col("value").cast(WEI).alias("value"), "block_timestamp"],
        where=effective_trace() & (F.col("to_address").isNotNull() | F.col("from_address").isNotNull()),
        end=end,
    )
    legs = F.array(
        F.struct(F.col("to_address").alias("address"), F.col("value").alias("value")),
        F.struct(F.col("from_address").alias("address"), (-F.col("value")).cast(WEI).alias("value")),
    )
    return (
        effective.select(F.explode(legs).alias("leg"), "block_timestamp")
        .select("leg.address", "leg.value", "block_timestamp")
        .where(F.col("address").isNotNull())
    )


def sender_fee_postings(transactions: SourceTable, end=None) -> DataFrame:
    """``-gas_used * gas_price`` to the sender of every transaction, whatever its status."""
    return transactions.rows(
        [F.col("from_address").alias("address"), (-fee_wei()).cast(WEI).alias("value"), "block_timestamp"],
        end=end,
    )


def _matched_blocks(blocks: SourceTable, end=None) -> DataFrame:
    return blocks.rows(["number", "timestamp", "miner"], end=end)


def miner_fee_postings(transactions: SourceTable, blocks: SourceTable, end=None) -> DataFrame:
    """Whole fee of the matched transactions per miner and block timestamp.

    Fees are summed per block before the join, so the join works on one row
    per block rather than one per transaction, then regrouped by miner.
    """
    per_block = (
        transactions.rows(["block_number", "block_timestamp", fee_wei().alias("fee")], end=end)
        .groupBy("block_number", "block_timestamp")
        .agg(F.sum("fee").alias("fee"))
    )
    matched = per_block.join(
        _matched_blocks(blocks, end),
        (per_block.block_number == F.col("number")) & (per_block.block_timestamp == F.col("timestamp")),
        "inner",
    )
    return (
        matched.groupBy(F.col("miner").alias("address"), F.col("timestamp").alias("block_timestamp"))
        .agg(F.sum("fee").cast(WEI).alias("value"))
        .select(*POSTING_COLUMNS)
    )


def transaction_postings(transactions: SourceTable, blocks: SourceTable, end=None) -> DataFrame:
    """Sender and miner fee legs per transaction, from one pass over transactions.

    Transactions are hash-partitioned on ``(block_number, block_timestamp)``;
    copies share those values, so de-duplication and the join to blocks reuse
    that one shuffle.  The miner legs are not summed per block here: for any
    downstream sum the result equals ``miner_fee_postings``.
    """
    keys = ["block_number", "block_timestamp"]
    tx = transactions.clustered_rows(["hash", *keys, "from_address", fee_wei().alias("fee")], keys, end=end)
    blk = blocks.clustered_rows(["number", "timestamp", "miner"], ["number", "timestamp"], end=end)
    joined = tx.join(
        blk, (tx.block_number == blk.number) & (tx.block_timestamp == blk.timestamp), "left"
    )
    legs = F.array(
        F.struct(F.col("from_address").alias("address"), (-F.col("fee")).cast(WEI).alias("value")),
        F.when(
            F.col("number").isNotNull(),
            F.struct(F.col("miner").alias("address"), F.col("fee").cast(WEI).alias("value")),
        ),
    )
    return (
        joined.select(F.explode(legs).alias("leg"), "block_timestamp")
        .where(F.col("leg").isNotNull())
        .select("leg.address", "leg.value", "block_timestamp")
    )


def ledger_postings(sources: EthSources, end=None) -> DataFrame:
    """All postings of the ledger: bag union of the four legs, none merged."""
    return (
        trace_postings(sources.traces, end)
        .unionByName(miner_fee_postings(sources.transactions, sources.blocks, end))
        .unionByName(sender_fee_postings(sources.transactions, end))
    )


def ledger_amounts(sources: EthSources, end=None) -> DataFrame:
    """Postings whose per-address sums equal the ledger's, built with the fewest shuffles.

    Use this for any aggregate over amounts; use :func:`ledger_postings` when
    the individual posting rows matter (counts, the written ledger).
    """
    return trace_postings(sources.traces, end).unionByName(
        transaction_postings(sources.transactions, sources.blocks, end)
    )


def daily_net_flow(postings: DataFrame) -> DataFrame:
    """Net change in wei per address and UTC day with postings.

    The partial aggregate collapses each address to one row per day and map
    task before the shuffle, so a hot address costs one row per task and day.
    """
    return (
        postings.groupBy(utc_day("block_timestamp").alias("date"), "address")
        .agg(F.sum("value").cast(WEI).alias("value"))
        .select("date", "address", "value")
    )


def write_ledger(postings: DataFrame, path: str) -> None:
    """Write postings as Parquet partitioned by their UTC day.

    Rows are clustered by day, and a busy day is spread over as many tasks as
    its size asks for.
    """
    dated = postings.withColumn("date", utc_day("block_timestamp"))
    dated.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
