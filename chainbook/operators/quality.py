"""Data-quality reports over the raw chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainbook.functions.columns import fee_wei, utc_day
from chainbook.sources.tables import EthSources, SourceTable


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored and distinct row counts per table; two rows match when every column does.

    Grouping by all columns treats nulls as equal and spreads rows over tasks by
    their full content, so no table is gathered in one place.
    """
    reports = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        reports.append(
            copies.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def block_continuity_check(blocks: SourceTable) -> DataFrame:
    """Blocks whose parent height is missing or whose parent hash disagrees with it.

    An equi-join on ``number - 1`` pairs each block with the block below it.
    """
    distinct = blocks.rows(["number", "hash", "parent_hash"])
    parents = distinct.select(F.col("number").alias("parent_number"), F.col("hash").alias("parent_stored_hash"))
    paired = distinct.where(F.col("number") > 0).join(
        parents, F.col("number") - 1 == F.col("parent_number"), "left"
    )
    issue = (
        F.when(F.col("parent_number").isNull(), F.lit("missing_parent"))
        .when(~F.col("parent_stored_hash").eqNullSafe(F.col("parent_hash")), F.lit("hash_mismatch"))
    )
    return paired.select("number", "parent_hash", issue.alias("issue")).where(F.col("issue").isNotNull())


def unmatched_fee_transactions(transactions: SourceTable, blocks: SourceTable) -> DataFrame:
    """Transactions whose fee no miner receives: no block matches number and timestamp."""
    tx = transactions.rows(["hash", "block_number", "block_timestamp", fee_wei().alias("fee")])
    blk = blocks.rows(["number", "timestamp"])
    return tx.join(
        blk,
        (tx.block_number == blk.number) & (tx.block_timestamp == blk.timestamp),
        "left_anti",
    ).select("hash", "block_number", "block_timestamp", "fee")


def load_completeness_daily(sources: EthSources) -> DataFrame:
    """What a load lacks per day: ``date, declared, stored, untraced, orphan_traces``.

    ``declared`` transactions are those that the day's blocks count, ``stored``
    those in the table.  ``untraced`` ones have no trace, and ``orphan_traces``
    name a transaction that is not stored; a match may have any date.  A complete
    load has ``declared`` equal to ``stored`` and zeros elsewhere on every day.

    Transactions and traces meet in one shuffle by hash, which also brings their
    copies together, so both checks need no join.
    """
    transactions, traces = sources.transactions, sources.traces
    rows = transactions.df.select(
        "hash", utc_day(transactions.time_col).alias("date"), F.lit(None).cast("string").alias("trace_id")
    ).unionByName(
        traces.df.where(F.col("transaction_hash").isNotNull()).select(
            F.col("transaction_hash").alias("hash"), utc_day(traces.time_col).alias("date"), "trace_id"
        )
    )
    is_trace = F.col("trace_id").isNotNull()
    per_hash = rows.repartition("hash").distinct().groupBy("hash", "date").agg(
        F.count_if(~is_trace).alias("stored"), F.count_if(is_trace).alias("traces")
    )
    same_hash = Window.partitionBy("hash")
    checked = per_hash.select(
        "date",
        "stored",
        F.when(F.max("traces").over(same_hash) == 0, F.col("stored")).alias("untraced"),
        F.when(F.max("stored").over(same_hash) == 0, F.col("traces")).alias("orphan_traces"),
    )
    names = ("declared", "stored", "untraced", "orphan_traces")

    def daily(df: DataFrame, *given: str) -> DataFrame:
        return df.groupBy("date").agg(*[(F.sum(n) if n in given else F.lit(None)).cast("long").alias(n) for n in names])

    blocks = sources.blocks.rows([utc_day(sources.blocks.time_col).alias("date"), F.col("transaction_count").alias("declared")])
    # Rewards name no transaction, but their days count too.
    trace_days = traces.df.select(utc_day(traces.time_col).alias("date"))
    parts = daily(checked, *names[1:]).unionByName(daily(blocks, "declared")).unionByName(daily(trace_days))
    return parts.groupBy("date").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
