"""Mixing sources to target weights by repeating documents.

The words of every source are added up and give its rate: how often each of its
words is to be taken.  A document is emitted as often as the whole part of the
rate says, and once more with the fraction's probability.

These draws are seeded by hashes, so a rerun takes the same copies.  They are
spread evenly over a source's documents in order of their size: of any few
neighbours, about the fraction gets a further copy.  A source then comes
several times nearer to its target than with separate draws, which matters
where a few long documents hold much of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import unused_name
from chainbook.operators.ranking import checkpoint_reliably, ranks_above
from chainbook.sources.files import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 20150730


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``(position, source, source_size, target)`` from rows of ``(source, size)``.

    Sources in order of their code points, null last, get ``weights`` in turn and
    share the words of all sources by them.  A target stops at ``most`` times
    its source's size; what it leaves goes to the others by weight, until none
    is above.  Each round finds the level, in words per unit of weight, that
    hands out all words given the sources that have stopped so far.
    """
    totals = checkpoint_reliably(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    ranks = ranks_above(totals.select(F.lit(0).alias("all"), "source"), "all", "source").select("source", "above")
    named = ranks.count()
    position = F.when(F.col("source").isNull(), F.lit(named)).otherwise(named - 1 - F.col("above"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(position, F.lit(len(weights))).cast("int"))
    shares = checkpoint_reliably(
        totals.join(ranks, "source", "left").select(
            position.alias("position"), "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("most")
        )
    )
    level, stopped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        row = shares.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(full).alias("stopped"),
        ).first()
        if not row["open"] or row["stopped"] == stopped:
            break
        level, stopped = (row["words"] - row["taken"]) / row["open"], row["stopped"]
    return shares.select("position", "source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def _unit(hashed: Column) -> Column:
    """A number from 0 up to 1 from the upper bits of a hash."""
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def _sized(docs: DataFrame, key: str, text: str, source: str) -> list[Column]:
    """What decides how often a row is taken: its source, its size and a hash of its key."""
    return [
        docs[source].alias("source"),
        word_count(docs[text]).alias("size"),
        F.xxhash64(docs[key], F.lit(SEED)).alias("hash"),
    ]


def copies(sized: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source_size``, ``target`` and ``copies`` for every distinct ``(source, size, hash)`` in ``sized``."""
    # Read back from files, so that Spark knows the size and broadcasts the table only if it is small.
    targets = stored(source_targets(sized.select("source", "size"), weights, most), "source-targets")
    places = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "position", F.struct("size", "hash").alias("place")
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole, fraction = F.floor(rate), rate - F.floor(rate)
    start = _unit(F.xxhash64("source", F.lit(SEED)))
    further = F.floor(start + (F.col("above") + 1) * fraction) - F.floor(start + F.col("above") * fraction)
    return (
        ranks_above(places, "position", "place")
        .join(targets, "position")
        .select("source", "place.size", "place.hash", "source_size", "target", (whole + further).cast("long").alias("copies"))
    )


def _same_place(a: DataFrame, b: DataFrame, source: str = "source", size: str = "size", hashed: str = "hash") -> Column:
    return a[source].eqNullSafe(b["source"]) & (a[size] == b["size"]) & (a[hashed] == b["hash"])


def mixture_plan(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=WEIGHTS, most=MOST_REPEATS
) -> DataFrame:
    """For every row ``key``, its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A null text has no words; null sources count as one source.  Rows that
    repeat both key and size are taken equally often, null keys too.  Sources
    without words have a target of 0, and none of their rows is taken.
    """
    sized = stored(docs.select(docs[key].alias("key"), *_sized(docs, key, text, source)), "sizes")
    decided = copies(sized, weights, most)
    return sized.join(decided, _same_place(sized, decided)).select(
        F.col("key").alias(key), sized["size"], "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=WEIGHTS, most=MOST_REPEATS
) -> DataFrame:
    """The mixture itself: rows of ``docs``, each as often as :func:`mixture_plan` says, columns as they were."""
    size, hashed, taken = (unused_name(docs, stem) for stem in ("_size", "_hash", "_taken"))
    parts = _sized(docs, key, text, source)
    decided = copies(stored(docs.select(*parts), "sizes"), weights, most)
    given = docs.withColumns({size: parts[1], hashed: parts[2]})
    repeats = F.explode(F.array_repeat(F.lit(0), decided["copies"].cast("int"))).alias(taken)
    columns = [given[f"`{name}`"] for name in docs.columns]
    return given.join(decided, _same_place(given, decided, source, size, hashed)).select(*columns, repeats).drop(taken)
