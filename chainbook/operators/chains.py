"""Daily transaction counts of seven chains, side by side.

All chains are tagged and unioned, then hash-partitioned by UTC day once: the
de-duplication (by chain and block hash), the per-chain daily sums and the
alignment of the chains on one row per day all run inside that partitioning,
with conditional aggregates instead of six outer joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.functions.columns import as_date, midnight_literal, utc_day, utc_midnight
from chainbook.sources.tables import CHAIN_TABLES, SourceTable

# Column order of the aligned report.
ALIGNED_CHAINS = ("ETC", "ETH", "BTC", "BCH", "LTC", "DASH", "ZEC")


def tagged_blocks(chains: dict[str, SourceTable], since: Column | None = None) -> DataFrame:
    """Distinct blocks of every chain as ``chain, day, transaction_count``.

    ``since`` is an optional lower bound on the block timestamp, applied to each
    scan so it reaches Parquet.  Copies share chain, day and hash, so after one
    exchange on ``day`` the de-duplication and any later grouping by day need
    no further shuffle.
    """
    parts = []
    for chain, table in chains.items():
        parts.append(
            table.dated(since=since).select(
                F.lit(chain).alias("chain"),
                F.col("hash"),
                utc_day(table.time_col).alias("day"),
                F.col("transaction_count").cast("long").alias("transaction_count"),
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    clustered = union.repartition("day")
    if any(table.key is not None for table in chains.values()):
        clustered = clustered.dropDuplicates(["day", "chain", "hash"])
    return clustered.drop("hash")


def chain_daily_counts(chains: dict[str, SourceTable]) -> DataFrame:
    """Sum of ``transaction_count`` per chain and UTC day with blocks, null when all are null."""
    return tagged_blocks(chains).groupBy("chain", "day").agg(
        F.sum("transaction_count").cast("long").alias("transaction_count")
    ).select("chain", utc_midnight("day").alias("day"), "transaction_count")


def _aligned(blocks: DataFrame) -> DataFrame:
    columns = []
    for chain in ALIGNED_CHAINS:
        mine = F.col("chain") == chain
        columns.append(F.sum(F.when(mine, F.col("transaction_count"))).cast("long").alias(chain))
        columns.append(F.max(mine).alias(f"{chain.lower()}_present"))
    return blocks.groupBy("day").agg(*columns)


def chain_alignment(chains: dict[str, SourceTable]) -> DataFrame:
    """Totals of all seven chains on each day the ETC chain has blocks, with presence flags.

    A chain without blocks that day gives null and false; a present chain whose
    counts are all null gives null and true.
    """
    aligned = _aligned(tagged_blocks(chains)).where("etc_present")
    flags = [f"{c.lower()}_present" for c in ALIGNED_CHAINS]
    return aligned.select(utc_midnight("day").alias("day"), *ALIGNED_CHAINS, *flags)


def chain_daily_transactions(chains: dict[str, SourceTable], as_of=None, lookback_days: int = 50) -> DataFrame:
    """Daily totals of seven chains over a trailing period, on days with ETC and BTC blocks.

    Keeps days later than ``as_of - lookback_days`` with no upper bound.  The
    bound is pushed into every chain's scan.  ``as_of`` may be a date, an ISO
    string, a date Column, or ``None`` for today.
    """
    if isinstance(as_of, Column):
        first_day = F.date_add(F.date_sub(as_of, lookback_days), 1)
        since = utc_midnight(first_day)
    else:
        day = as_date(as_of) or _dt.date.today()
        since = midnight_literal(day - _dt.timedelta(days=lookback_days - 1))
    aligned = _aligned(tagged_blocks(chains, since)).where(F.col("etc_present") & F.col("btc_present"))
    return aligned.select(
        utc_midnight("day").alias("day"), *[F.col(c) for c in CHAIN_TABLES]
    ).orderBy("day")
