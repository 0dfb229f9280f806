"""Exact descending ranks within groups, computed across many tasks.

``row_number() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a
group to one task.  When a group is a whole day of balances (every address
ever seen) that task holds hundreds of millions of rows, so this module ranks
with a distributed prefix sum instead:

1. Equal values are collapsed to ``(g, v, ties)`` by an aggregate with a
   map-side partial, so even a value held by a third of all rows is one row.
2. The distinct values are range-partitioned on ``(g, v desc)``.  Spark samples
   the data to pick the bounds, so every slice holds about the same number of
   distinct values.  The slice index is stored with each row and the result is
   checkpointed, which fixes the slices even if a task is retried.
3. Per slice and group the row count is summed; a window over that small table
   (at most slices + groups rows) gives each slice's offset.
4. Inside a slice a window counts the rows ranked above each value.

The result gives, for every distinct value, how many rows of its group rank
strictly above it.  Ties may then take consecutive ranks in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
# Largest number of ranks expanded from one tie group in a single output row.
RANK_CHUNK = 100_000


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    The folder comes from the cluster's ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``); it must be shared storage on a real cluster.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before ranking large groups")
    return df.checkpoint(eager=True)


def ranks_above(values: DataFrame, group: str, value: str, slices: int | None = None) -> DataFrame:
    """``(group, value, ties, above)`` for each distinct value of each group.

    ``ties`` is how many input rows carry the value and ``above`` how many rows
    of the same group have a strictly larger value.  Null values are dropped.
    """
    spark = values.sparkSession
    slices = slices or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ties = (
        values.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).cast("long").alias("ties"))
    )
    ranged = checkpoint_reliably(
        ties.repartitionByRange(slices, F.col(group).asc(), F.col(value).desc()).withColumn(
            SLICE, F.spark_partition_id()
        )
    )
    slice_rows = ranged.groupBy(SLICE, group).agg(F.sum("ties").cast("long").alias("slice_rows"))
    earlier = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_rows.select(
        SLICE, group, F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0)).cast("long").alias("slice_offset")
    )
    higher = Window.partitionBy(SLICE, group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        SLICE, group, value, "ties", F.coalesce(F.sum("ties").over(higher), F.lit(0)).cast("long").alias("in_slice")
    )
    # offsets has at most slices + groups - 1 rows, a bound fixed before running.
    return local.join(F.broadcast(offsets), [SLICE, group]).select(
        group, value, "ties", (F.col("slice_offset") + F.col("in_slice")).alias("above")
    )


def expand_ranks(ranked: DataFrame, group: str, value: str) -> DataFrame:
    """One row per input row: ``(group, value, rank)`` with ranks 1, 2, ... per group.

    A tie group is first cut into chunks of at most ``RANK_CHUNK`` ranks and the
    chunks are spread over tasks, so a huge tie never lands in one task.
    """
    chunk_starts = F.sequence(F.lit(0).cast("long"), F.col("ties") - 1, F.lit(RANK_CHUNK).cast("long"))
    chunks = ranked.select(group, value, "ties", "above", F.explode(chunk_starts).alias("chunk_start"))
    first = F.col("above") + F.col("chunk_start") + 1
    last = F.col("above") + F.least(F.col("chunk_start") + RANK_CHUNK, F.col("ties"))
    return chunks.repartition(group, value, "chunk_start").select(
        group, value, F.explode(F.sequence(first, last)).alias("rank")
    )
