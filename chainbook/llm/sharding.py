"""Placement of rows on a tree of weighted shards by hash draws.

A row descends from the root.  At each node every child draws
``-ln(u) / weight``, where ``u`` hashes the row's key with the child's name,
and the smallest draw wins, so a child receives keys in proportion to its
weight.  When a weight changes, only that child's draws change: keys move into
it or out of it and nowhere else at that level, and movement stays inside the
subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
FIRST_SHARDS = 16
SLOT_GROUPS = 4096


def shard_tree(shards: int) -> dict:
    """Regions of racks of equal shards, and a region for each shard after the first ``FIRST_SHARDS``.

    A leaf is a shard number.  A shard with a region of its own changes no weight
    inside an older one, so it takes rows only into itself.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    tree = {}
    for shard in range(min(shards, FIRST_SHARDS)):
        region = tree.setdefault(f"region-{shard // per_region}", {})
        region.setdefault(f"rack-{shard // SHARDS_PER_RACK}", {})[f"shard-{shard}"] = (shard, 1.0)
    for shard in range(FIRST_SHARDS, shards):
        tree[f"added-{shard}"] = {f"rack-of-{shard}": {f"shard-{shard}": (shard, 1.0)}}
    return tree


def weight(node) -> float:
    """Sum of the shard weights below ``node``."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else node[1]


def _draw(key: Column, name: str, share: float) -> Column:
    # 53 random bits, moved half a step off zero so that the logarithm is finite.
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(unit) / share


def place(key: Column, tree: dict) -> Column:
    """Shard number of ``key`` in ``tree``; a null key is a key like any other."""
    children = [(name, child) for name, child in tree.items() if weight(child) > 0]
    if len(children) == 1:
        child = children[0][1]
        return place(key, child) if isinstance(child, dict) else F.lit(child[0])
    winner = F.array_min(
        F.array(*[F.struct(_draw(key, name, weight(child)).alias("d"), F.lit(i).alias("i")) for i, (name, child) in enumerate(children)])
    )["i"]
    if not isinstance(children[0][1], dict):
        return F.element_at(F.array(*[F.lit(leaf[0]) for _, leaf in children]), winner + 1)

    def below(drawn: Column) -> Column:
        chosen = F.when(drawn == 0, place(key, children[0][1]))
        for i, (_, child) in enumerate(children[1:], 1):
            chosen = chosen.when(drawn == i, place(key, child))
        return chosen

    # The one-element array makes Spark draw once per level, not once per branch.
    return F.transform(F.array(winner), below)[0]


def number_slots(placed: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard 0, 1, 2, ... without gaps, over many tasks.

    Rows are dealt by a hash of ``order`` into ``SLOT_GROUPS`` groups per shard.
    Each group is numbered on its own and starts where the groups before it end.
    Rows that are equal in all of ``order`` take their numbers in any order.
    """
    group = F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)).cast("int")
    grouped = placed.withColumn("_group", group)
    # At most SLOT_GROUPS rows per shard, whatever the input holds.
    sizes = grouped.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_group").orderBy(*order)
    return (
        grouped.withColumn("_at", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), [shard, "_group"])
        .withColumn(slot, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_group", "_at", "_start")
    )


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot and next shard of every row of ``docs``.

    Returns ``key``, the text's size in bytes plus one, its CRC-32, ``shard``,
    ``slot`` and ``grown_shard``, the shard once one more exists.  From ``FIRST_SHARDS``
    shards on, a row's next shard is its present one or the new one.  A null text
    counts as empty, null keys share one shard, and repeated rows each get a
    slot of their own.  An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        place(F.col(key), shard_tree(shards)).cast("int").alias("shard"),
        place(F.col(key), shard_tree(shards + 1)).cast("int").alias("grown_shard"),
    )
    return number_slots(placed, "shard", [key, "text_crc32", "size"])
