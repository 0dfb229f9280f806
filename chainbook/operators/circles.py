"""Groups of addresses among which ether can circle: strongly connected parts of the transfer graph.

Links that cannot lie on a circle are trimmed first: their sender receives
nothing, or their receiver sends nothing.  Every address then takes the
smallest number among those that lead to it.  An address that keeps its own
number is a root, and those of its number that lead back to it are its circle.
Circles found are taken out and the rest goes round again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, wei_to_ether
from chainbook.operators.edges import TARGET, transfer_edges_wei
from chainbook.operators.graph import numbered, partner_pairs
from chainbook.sources.files import stored
from chainbook.sources.tables import SourceTable

# Trimming goes on as long as a pass removes at least this share of the links.
WORTH_TRIMMING = 0.05


def trimmed(links: DataFrame) -> DataFrame:
    """``links`` without most of those that lie on no circle."""
    size = links.count()
    while size:
        receivers, senders = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        links = stored(links.join(receivers, "src", "left_semi").join(senders, "dst", "left_semi"))
        before, size = size, links.count()
        if before - size < WORTH_TRIMMING * before:
            break
    return links


def settle(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, label)`` with the smallest label among an address and all that lead to it.

    ``labels`` has ``id``, ``label`` and ``fresh``: whether the label is still to be
    passed on.  Only labels that fell in a round are passed on in the next.
    """
    labels = stored(labels)
    while not labels.where("fresh").isEmpty():
        offers = (
            links.join(labels.where("fresh").select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        labels = stored(
            labels.join(offers, "id", "left").select(
                "id", F.least("label", "offer").alias("label"), F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("fresh")
            )
        )
    return labels.select("id", "label")


def strong_components(links: DataFrame) -> DataFrame:
    """``(id, circle)`` for every node of ``links(src, dst)`` on a circle with another one."""
    found = []
    links = trimmed(links)
    while not links.isEmpty():
        nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        roots = settle(links, nodes.select("id", F.col("id").alias("label"), F.lit(True).alias("fresh")))
        ends = [roots.select(F.col("id").alias(end), F.col("label").alias(f"{end}_root")) for end in ("src", "dst")]
        rooted = links.join(ends[0], "src").join(ends[1], "dst")
        backwards = stored(
            rooted.where("src_root = dst_root").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        )
        is_root = F.col("id") == F.col("label")
        returning = settle(backwards, roots.select("id", F.when(is_root, 0).otherwise(1).alias("label"), is_root.alias("fresh")))
        members = stored(
            returning.where("label = 0").select("id").join(roots, "id").select("id", F.col("label").alias("circle"))
        )
        found.append(members)
        for end in ("src", "dst"):
            links = links.join(members.select(F.col("id").alias(end)), end, "left_anti")
        links = trimmed(stored(links))
    if not found:
        return links.select(F.col("src").alias("id"), F.col("dst").alias("circle"))
    together = found[0]
    for members in found[1:]:
        together = together.unionByName(members)
    # A root that nobody leads back to is alone.
    shared = stored(together.groupBy("circle").count().where("count > 1"))
    return together.join(shared, "circle").select("id", "circle")


def transfer_circles(transactions: SourceTable) -> DataFrame:
    """``address, circle, sent_eth`` for every address on a circle of transfers with another one.

    ``circle`` is the smallest address of the group and ``sent_eth`` what the address
    sent to the others in it.  Transfers to oneself make no circle.
    """
    nodes, links = numbered(partner_pairs(transactions))
    members = stored(strong_components(links).join(nodes, "id").select("address", "circle"))
    names = stored(members.groupBy("circle").agg(F.min("address").alias("name")))
    named = stored(members.join(names, "circle").select("address", F.col("name").alias("circle")))
    payers = named.select(F.col("address").alias("from_address"), "circle")
    payees = named.select(F.col("address").alias(TARGET), F.col("circle").alias("payee_circle"))
    sent = (
        transfer_edges_wei(transactions)
        .where(F.col("from_address") != F.col(TARGET))
        .groupBy("from_address", TARGET)
        .agg(F.sum("value").cast(WEI).alias("value"))
    )
    inside = stored(sent).join(payers, "from_address").join(payees, TARGET).where("circle = payee_circle")
    return inside.groupBy(F.col("from_address").alias("address"), "circle").agg(wei_to_ether(F.sum("value")).alias("sent_eth"))
