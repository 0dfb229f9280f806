"""Near-duplicate texts: SimHash fingerprints linked at a few differing bits.

The 64 bits are cut into so few segments that two linked fingerprints must
have one segment differing in at most one bit.  Every fingerprint is therefore
indexed under each segment with each of its bits wiped in turn; an equality
join on these variants finds every candidate, and a bit count verifies it.
Equal fingerprints are one node throughout, so exact copies cost nothing.

A variant shared by very many fingerprints is not joined with itself.  There
every way to wipe up to the allowed number of bits is spelt out instead:
fingerprints that agree on the rest are linked by definition, and a star to the
smallest of them joins the same components at a cost linear in the group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.text import text_bytes
from chainbook.operators.graph import connected_components
from chainbook.operators.ranking import checkpoint_reliably

BITS = 64
HASH_SEED = 42
PAIR_LIMIT = 10_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of all word shingles.

    Shorter texts are one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last)
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = 3):
    """Pandas UDF from UTF-8 texts to fingerprints, as signed longs."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return of


def _signed(mask: int) -> int:
    mask &= (1 << BITS) - 1
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(distance: int) -> list[list[int]]:
    """Bits of each segment; one of them differs by at most one bit in every link."""
    bounds = np.linspace(0, BITS, distance // 2 + 2).astype(int).tolist()
    return [list(range(a, b)) for a, b in zip(bounds, bounds[1:])]


def fingerprint_links(nodes: DataFrame, distance: int = 3, pair_limit: int = PAIR_LIMIT) -> DataFrame:
    """Links ``(u, v)`` that join all distinct fingerprints within ``distance`` bits.

    ``nodes`` has one distinct long per row in ``print``.  Variants shared by at
    most ``pair_limit`` fingerprints give every linked pair; larger ones give
    stars that connect the same fingerprints.
    """
    if not 1 <= distance <= 3:
        raise ValueError("distance is 1, 2 or 3 bits")
    spark = nodes.sparkSession
    segments = _segments(distance)
    keys = []
    for bits in segments:
        whole = sum(1 << b for b in bits)
        keys += [F.col("print").bitwiseAND(F.lit(_signed(whole & ~(1 << b)))) for b in bits]
    variants = nodes.select("print", F.posexplode(F.array(*keys)).alias("wiped", "key"))
    sharing = Window.partitionBy("wiped", "key")
    shared = checkpoint_reliably(variants.withColumn("n", F.count(F.lit(1)).over(sharing)).where("n > 1"))

    few = shared.where(F.col("n") <= pair_limit)
    a, b = few.select("wiped", "key", F.col("print").alias("u")), few.select("wiped", "key", F.col("print").alias("v"))
    differing = F.col("u").bitwiseXOR(F.col("v"))
    # Equal segments meet under each of their variants; the first one is enough.
    first_meeting = F.col("wiped").isin([bits[0] for bits in segments]) | (F.expr("getbit(u ^ v, wiped)") == 1)
    pairs = (
        a.join(b, ["wiped", "key"])
        .where((F.col("u") < F.col("v")) & (F.bit_count(differing) <= distance) & first_meeting)
        .select("u", "v")
    )
    many = shared.where(F.col("n") > pair_limit)
    if many.isEmpty():
        return pairs.distinct()
    # Ways to wipe the bits that a variant leaves open: a table of fixed size.
    masks = []
    for bits in segments:
        others = [x for x in range(BITS) if x not in bits]
        wipes = [sum(1 << x for x in some) for some in combinations(others, distance)]
        wipes_too = [sum(1 << x for x in some) for some in combinations(others, distance - 1)]
        for bit in bits:
            masks += [(bit, _signed(~m)) for m in wipes] + [(bit, _signed(~(m | 1 << bit))) for m in wipes_too]
    table = spark.createDataFrame(pd.DataFrame(masks, columns=["wiped", "mask"]), "wiped int, mask long")
    agreeing = Window.partitionBy("wiped", "key", "mask", "rest")
    stars = (
        many.join(F.broadcast(table), "wiped")
        .withColumn("rest", F.col("print").bitwiseAND(F.col("mask")))
        .select(F.min("print").over(agreeing).alias("u"), F.col("print").alias("v"))
        .where("u <> v")
    )
    return pairs.unionByName(stars).distinct()


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, distance: int, pair_limit: int) -> DataFrame:
    """Every row's ``key``, text hash ``body`` and ``print``, with its group's first row in ``owner``."""
    rows = checkpoint_reliably(
        docs.select(
            F.col(key).alias("key"),
            F.xxhash64(text).alias("body"),
            fingerprints(shingle)(text_bytes(text)).alias("print"),
        )
    )
    # Null keys sort last, so a group is named by a key wherever it has one.
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "body")
    nodes = rows.groupBy("print").agg(F.min(order).alias("first"))
    components = connected_components(fingerprint_links(nodes.select("print"), distance, pair_limit))
    labelled = checkpoint_reliably(
        nodes.join(components, nodes["print"] == components["node"], "left").select(
            "print", "first", F.coalesce("component", "print").alias("component")
        )
    )
    owners = labelled.groupBy("component").agg(F.min("first").alias("owner"))
    return rows.join(labelled.join(owners, "component").select("print", "owner"), "print")


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
    pair_limit: int = PAIR_LIMIT,
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest key among all rows reachable over links of
    at most ``distance`` bits.  Null and blank texts share fingerprint zero and
    are linked like any others; a group whose keys are all null has a null
    component.  Every input row gives one row, repeated ones too.
    """
    return _grouped(docs, key, text, shingle, distance, pair_limit).select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("owner.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
    pair_limit: int = PAIR_LIMIT,
) -> DataFrame:
    """``docs`` with one row left of every near-duplicate group: that with the smallest key.

    Columns stay as they were.  Rows equal in both key and text count as one row
    and stay or go together.
    """
    groups = _grouped(docs, key, text, shingle, distance, pair_limit)
    gone = (
        groups.where(~(F.col("key").eqNullSafe(F.col("owner.key")) & (F.col("body") == F.col("owner.body"))))
        .select(F.col("key").alias("_gone_key"), F.col("body").alias("_gone_body"))
        .distinct()
    )
    same = docs[key].eqNullSafe(gone["_gone_key"]) & (F.xxhash64(docs[text]) == gone["_gone_body"])
    return docs.join(gone, same, "left_anti")
