"""How deep each address sits in the densely linked core of the transfer graph.

The core number of an address is the fixed point of a local rule (Lü et al.,
"The H-index of a network node and its relation to degree and coreness", 2016):
start from the number of neighbours, then let every address take the largest
``k`` for which ``k`` of its neighbours have ``k`` or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainbook.operators.edges import transfer_edges_wei
from chainbook.operators.graph import both_ways, by_exchange, graph_nodes, numbered, partner_pairs
from chainbook.sources.files import stored
from chainbook.sources.tables import SourceTable


def neighbours_by_core(links: DataFrame, cores: DataFrame) -> DataFrame:
    """Number of ``neighbours`` of every ``id`` with each ``core``."""
    return (
        links.join(by_exchange(cores.select(F.col("id").alias("dst"), "core")), "dst")
        .groupBy(F.col("src").alias("id"), "core")
        .agg(F.count(F.lit(1)).alias("neighbours"))
    )


def core_numbers(links: DataFrame) -> DataFrame:
    """``(id, core)`` of every node of ``links(src, dst)``, which holds every link both ways.

    Neighbours are counted by their value before an address is looked at as a
    whole, so a hub costs one row per value, not one per neighbour.
    """
    cores = stored(links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core"))).withColumn(
        "changed", F.lit(True)
    )
    highest_first = Window.partitionBy("id").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not cores.where("changed").isEmpty():
        by_value = neighbours_by_core(links, cores)
        reached = by_value.select("id", F.least("core", F.sum("neighbours").over(highest_first)).alias("next"))
        following = reached.groupBy("id").agg(F.max("next").alias("next"))
        cores = stored(
            by_exchange(cores).join(following, "id").select("id", F.col("next").alias("core"), (F.col("next") < F.col("core")).alias("changed"))
        )
    return cores.select("id", "core")


def transfer_graph_core(transactions: SourceTable) -> DataFrame:
    """``address, core`` for every address of the transfer graph, 0 for those without a neighbour."""
    nodes, links = numbered(partner_pairs(transactions))
    cores = by_exchange(core_numbers(stored(both_ways(links)))).join(nodes, "id").select("address", "core")
    return graph_nodes(transfer_edges_wei(transactions)).join(by_exchange(cores), "address", "left").select(
        "address", F.coalesce("core", F.lit(0)).cast("long").alias("core")
    )
