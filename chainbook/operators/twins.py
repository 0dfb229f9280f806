"""Addresses that trade with nearly the same counterparties as another one.

Every address gets a signature: for each of many hash functions the smallest
hash among its counterparties.  Two addresses agree in a share of the places
that is about the number of counterparties they share over all they have.
Sorted by their signatures, starting from a different place each time, similar
addresses stand next to each other.  Neighbours in these orders are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.operators.graph import both_ways, by_exchange, numbered, partner_pairs
from chainbook.sources.files import stored
from chainbook.sources.tables import SourceTable

PLACES = 96
ORDERS = 32
# Places of the signature that an order looks at, and how many followers each address is compared with.
DEPTH = 6
FOLLOWERS = 4
# How far the similarity of two signatures may lie below the asked one.
MARGIN = 0.2


def signatures(links: DataFrame, least: int) -> DataFrame:
    """``id``, number of ``partners``, ``signature`` and a ``digest`` of the set of partners, for those with ``least`` or more.

    ``sketch`` has the last bits of each place: equal places stay equal, and
    different ones become so once in 128 times.  All are sums and minima.  Links are first dealt in order of both ends: an
    address then has its partners in one task and leaves it as one row, while a
    hub's partners are shared out among several.
    """
    # The upper half of each hash tells partners apart.
    hashes = [F.min(F.shiftright(F.xxhash64("dst", F.lit(place)), 32).cast("int")).alias(f"h{place}") for place in range(PLACES)]
    checks = [F.bit_xor(F.xxhash64("dst", F.lit(-seed))).alias(f"x{seed}") for seed in (1, 2)]
    dealt = links.repartitionByRange("src", "dst")
    grouped = dealt.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("partners"), *hashes, *checks)
    places = [F.col(f"h{place}") for place in range(PLACES)]
    return grouped.where(F.col("partners") >= least).select(
        "id",
        "partners",
        F.array(*places).alias("signature"),
        F.array(*[place.bitwiseAND(F.lit(127)).cast("byte") for place in places]).alias("sketch"),
        F.struct("partners", "x1", "x2").alias("digest"),
    )


def _alike_followers(similarity: float):
    """Pairs of rows that follow each other closely and whose sketches agree often enough, from rows in order."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, partners, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, PLACES), np.int8)
        for batch in batches:
            # The last rows of the batch before have followers in this one.
            held = len(ids)
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            partners = np.concatenate([partners, batch.column("partners").to_numpy()])
            sketches = np.concatenate([sketches, batch.column("sketch").flatten().to_numpy().reshape(-1, PLACES)])
            for distance in range(1, FOLLOWERS + 1):
                after = np.arange(max(held, distance), len(ids))
                before = after - distance
                near = np.minimum(partners[before], partners[after]) >= similarity * np.maximum(partners[before], partners[after])
                # Where one order ends and the next begins, an address may follow itself.
                near &= ids[before] != ids[after]
                before, after = before[near], after[near]
                alike = (sketches[before] == sketches[after]).sum(axis=1) >= (similarity - MARGIN) * PLACES
                before, after = before[alike], after[alike]
                yield pa.RecordBatch.from_pydict({
                    "a": np.minimum(ids[before], ids[after]),
                    "b": np.maximum(ids[before], ids[after]),
                    "partners": partners[before] + partners[after],
                })
            ids, partners, sketches = ids[-FOLLOWERS:], partners[-FOLLOWERS:], sketches[-FOLLOWERS:]

    return compared


def neighbours_in_order(signed: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of addresses that follow each other closely in one of the orders and look similar, and their ``partners``.

    Each order is cut into slices of even size, so that a great many similar
    addresses don't meet in one task.  Every row brings its sketch along, so that
    pairs are judged where they meet and only similar ones go on.
    """
    slices = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = PLACES // ORDERS
    # The first places follow the last ones.
    ring = F.concat("signature", F.slice("signature", 1, DEPTH))
    return (
        signed.select("id", "partners", "sketch", ring.alias("ring"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
        .select("id", "partners", "sketch", "order", F.slice("ring", F.col("order") * start + 1, DEPTH).alias("key"))
        .repartitionByRange(slices, "order", "key", "id")
        .sortWithinPartitions("order", "key", "id")
        .select("id", "partners", "sketch")
        .mapInArrow(_alike_followers(similarity), "a long, b long, partners long")
        .distinct()
    )


def most_similar(links: DataFrame, least: int, similarity: float) -> DataFrame:
    """``(id, twin, similarity)`` of nodes of ``links(src, dst)``, which holds every link both ways."""
    signed = stored(signatures(links, least))
    # Those with the very same partners are twins of each other; one of them stands for all in what follows.
    same = stored(signed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")))
    equal = signed.join(by_exchange(same), "digest").where("first < last").select(
        "id", F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("twin"), F.lit(1.0).alias("similarity")
    )
    distinct = stored(signed.join(by_exchange(same.select(F.col("first").alias("id"))), "id", "left_semi").drop("digest"))
    pairs = stored(neighbours_in_order(distinct, similarity))
    shared = (
        pairs.join(links.select(F.col("src").alias("a"), F.col("dst").alias("partner")), "a")
        .join(links.select(F.col("src").alias("b"), F.col("dst").alias("partner")), ["b", "partner"])
        .groupBy("a", "b", "partners")
        .agg(F.count(F.lit(1)).alias("shared"))
        .select("a", "b", (F.col("shared") / (F.col("partners") - F.col("shared"))).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    ways = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("twin")), F.struct(F.col("b").alias("id"), F.col("a").alias("twin"))))
    found = shared.select(ways.alias("way"), "similarity").select("way.id", "way.twin", "similarity").unionByName(equal)
    best = found.groupBy("id").agg(F.max(F.struct("similarity", (-F.col("twin")).alias("twin"))).alias("best"))
    return best.select("id", (-F.col("best.twin")).alias("twin"), "best.similarity")


def counterparty_twins(transactions: SourceTable, min_counterparties: int = 3, min_similarity: float = 0.5) -> DataFrame:
    """``address, twin, similarity``: another address that trades with nearly the same counterparties.

    Similarity is the number of counterparties that two addresses share over the
    number that at least one of them has.  The best match is found for well over
    nine in ten addresses that have one; others get a lesser one or none.
    """
    nodes, links = numbered(partner_pairs(transactions))
    twins = stored(most_similar(stored(both_ways(links)), min_counterparties, min_similarity))
    return (
        twins.join(by_exchange(nodes), "id")
        .join(by_exchange(nodes.select(F.col("id").alias("twin"), F.col("address").alias("twin_address"))), "twin")
        .select("address", F.col("twin_address").alias("twin"), "similarity")
    )
