"""Iterative algorithms on the transfer graph: connected components and PageRank.

Both run as a short driver loop of DataFrame jobs; each round is a join and an
aggregate over the edge table, never a collect of graph data.  Every few rounds
the working table is checkpointed to the session's checkpoint folder, which
keeps the plan small and lets a lost executor recompute from the last
checkpoint instead of from the source scan.  Hubs (an exchange that receives a
tenth of all transfers) make skewed join keys.  Aggregates are checkpointed
before they are joined to the edges they came from: both sides then reach the
join by plain exchanges, which adaptive execution can split.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.operators.edges import TARGET, transfer_edges_wei
from chainbook.operators.ranking import checkpoint_reliably
from chainbook.sources.files import stored
from chainbook.sources.tables import SourceTable


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Non-null addresses at either end of an edge."""
    return (
        edges.select(F.col("from_address").alias("address"))
        .unionByName(edges.select(F.col(TARGET).alias("address")))
        .where(F.col("address").isNotNull())
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest node around ``u``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = checkpoint_reliably(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node at or below ``u`` to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    smallest = checkpoint_reliably(down.groupBy("u").agg(F.min("v").alias("m")))
    linked = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(smallest.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(u, component)`` for every node of an undirected edge table ``(u, v)``.

    Alternates the Large-Star and Small-Star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in a logarithmic number of rounds.  At the fixed point every edge points
    from a node to the smallest node of its component, and no edge leaves that
    smallest node.
    """
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = checkpoint_reliably(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    for _ in range(max_rounds):
        current = checkpoint_reliably(_small_star(_large_star(current)))
        roots = current.select(F.col("u").alias("v")).distinct()
        if current.join(roots, "v", "left_semi").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def transfer_graph_components(transactions: SourceTable, end=None) -> DataFrame:
    """Weakly connected component of every address, named by its smallest address."""
    edges = transfer_edges_wei(transactions, end)
    linked = edges.where(F.col(TARGET).isNotNull()).select(
        F.col("from_address").alias("u"), F.col(TARGET).alias("v")
    )
    labels = connected_components(linked)
    return (
        graph_nodes(edges)
        .join(labels, F.col("address") == F.col("node"), "left")
        .select("address", F.coalesce("component", "address").alias("component"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-8,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank over ``nodes(address)`` and weighted ``edges(src, dst, weight)``.

    Rank that reaches a node without out-edges is spread evenly over all nodes,
    so the ranks always sum to 1.  Each round is one join of the ranks with the
    edges, one aggregate by target and one join back, written to a checkpoint,
    so the plan stays one round deep however many rounds run.  A small
    aggregate over that checkpoint returns the largest relative change and the
    rank held by nodes without out-edges, which the next round spreads.
    Iteration stops once no rank changed by more than ``tolerance`` of its
    value; the distance to the fixed point is then at most about
    ``tolerance * damping / (1 - damping)``, relative.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank"))
    out_weight = checkpoint_reliably(edges.groupBy("src").agg(F.sum("weight").alias("out_weight")))
    links = checkpoint_reliably(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    )
    ranks = checkpoint_reliably(
        nodes.join(out_weight, nodes.address == out_weight.src, "left").select(
            "address", F.lit(1.0 / n).alias("rank"), F.col("src").isNull().alias("dangling")
        )
    )
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    teleport = (1.0 - damping) / n
    for _ in range(max_rounds):
        inflow = (
            ranks.join(links, ranks.address == links.src)
            .groupBy(F.col("dst").alias("address"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        spread = F.lit(teleport + damping * dangling_mass / n)
        step = checkpoint_reliably(
            ranks.join(inflow, "address", "left").select(
                "address",
                (spread + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                "dangling",
                F.col("rank").alias("previous"),
            )
        )
        ranks = step.drop("previous")
        change, dangling_mass = step.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if change is None or change < tolerance:
            return ranks.drop("dangling")
    raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")


def transfer_graph_pagerank(transactions: SourceTable, end=None) -> DataFrame:
    """PageRank of every address of the directed transfer graph, parallel edges counted."""
    edges = transfer_edges_wei(transactions, end)
    weighted = (
        edges.where(F.col(TARGET).isNotNull())
        .groupBy(F.col("from_address").alias("src"), F.col(TARGET).alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(graph_nodes(edges), weighted)


def partner_pairs(transactions: SourceTable) -> DataFrame:
    """Distinct pairs ``(from_address, to_address)`` of different addresses joined by a transfer."""
    # A pair stays one pair however often its rows were stored.
    pairs = transfer_edges_wei(replace(transactions, key=None)).select("from_address", F.col(TARGET).alias("to_address"))
    return pairs.where(F.col("from_address") != F.col("to_address")).distinct()


def by_exchange(nodes: DataFrame) -> DataFrame:
    """``nodes`` to be joined by exchanges, not by a copy that passes through the driver.

    Stored numbers take so little room that Spark would send millions of them to
    every executor, and in loops of joins once a round.
    """
    return nodes.hint("merge")


def numbered(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes(address, id)`` and the pairs as ``links(src, dst)`` of these numbers.

    Rounds of joins run several times faster on numbers than on 42-letter addresses.
    """
    ends = pairs.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct()
    nodes = stored(ends.withColumn("id", F.monotonically_increasing_id()))
    links = pairs.join(by_exchange(nodes.select(F.col("address").alias("from_address"), F.col("id").alias("src"))), "from_address").join(
        by_exchange(nodes.select(F.col("address").alias("to_address"), F.col("id").alias("dst"))), "to_address"
    )
    return nodes, stored(links.select("src", "dst"))


def both_ways(links: DataFrame) -> DataFrame:
    """Distinct links with every link's reverse."""
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
