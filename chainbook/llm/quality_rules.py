"""Text quality by weak supervision, in SQL expressions alone.

Simple rules look at counts taken from a text and each votes good, bad or
abstains.  No rule decides alone: expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule votes which way on
good and on bad texts, and the posterior probability that a text is good
follows from all votes together.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import ASCII_SPACE, unused_name
from chainbook.operators.ranking import checkpoint_reliably

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
MARKS = r"\p{Punct}"
FEWEST_WORDS = 10

# Each rule: a share taken over the words (or lines), the value from which it votes bad, and that up to which it votes good.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.2, 0.02),
    "marks": ("n_marks", "n_words", 0.45, 0.3),
    "repeated_windows": ("n_repeat_words", "n_words", 0.15, 0.01),
    "shouting": ("n_capitals", "word_chars", 0.4, 0.1),
    "exclamations": ("n_exclaimed", "n_words", 0.2, 0.02),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5, 0.0),
    "long_words": ("word_chars", "n_words", 14.0, 9.0),
}
VOTES = ("bad", "none", "good")
# Expected votes of an untested rule on bad and on good texts, worth this many texts in a corpus of any size.
PRIOR = {"bad": (0.3, 0.1, 0.6), "good": (0.01, 0.09, 0.9)}
PRIOR_TEXTS = 30
GOOD_SHARE = 0.9
ROUNDS = 25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, given the hash of the window at each word."""

    def from_sorted(s: Column) -> Column:
        def repeated(j: Column) -> Column:
            own = F.get(s, j)["x"]
            return own.eqNullSafe(F.get(s, j - 1)["x"]) | own.eqNullSafe(F.get(s, j + 1)["x"])

        places = F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 1), repeated), lambda j: F.get(s, j)["i"])
        return let(
            F.sort_array(places),
            lambda p: F.aggregate(
                F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    return let(F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i")))), from_sorted)


def _repeat_words(words: Column) -> Column:
    # Windows at the text's end are shorter, and so equal to no other.
    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w)))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules look at; a null text counts as empty.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` are the
    words in five-word windows found twice or more in the text, ``n_dup_lines``
    the lines with a word that equal an earlier line.
    """
    content = F.coalesce(text, F.lit(""))
    blank = F.lit(ASCII_SPACE)
    trimmed = F.btrim(content, blank)
    count = lambda column, name: column.cast("long").alias(name)
    lines = let(
        F.filter(F.split(content, "\n"), lambda line: F.btrim(line, blank) != ""),
        lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")),
    )

    def counts(words: Column) -> Column:
        return let(
            lines,
            lambda line: F.struct(
                count(F.size(words), "n_words"),
                count(F.char_length(F.array_join(words, "")), "word_chars"),
                count(F.regexp_count(content, F.lit(SYMBOLS)), "n_symbols"),
                count(line["all"] - line["distinct"], "n_dup_lines"),
                count(_repeat_words(words), "n_repeat_words"),
                count(F.regexp_count(content, F.lit(MARKS)), "n_marks"),
                count(F.regexp_count(content, F.lit("[A-Z]")), "n_capitals"),
                count(F.regexp_count(content, F.lit("!")), "n_exclaimed"),
                count(line["all"], "n_lines"),
            ),
        )

    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    return let(words, counts)


def base_failed(counts: Column) -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def votes(counts: Column) -> Column:
    """One vote per rule as an array: 0 bad, 1 none, 2 good.  Texts without words get no votes."""

    def vote(part: str, whole: str, bad: float, good: float) -> Column:
        share = counts[part] / F.nullif(counts[whole], F.lit(0).cast("long"))
        return F.when(share >= bad, 0).when(share <= good, 2).otherwise(1)

    return F.array(*[vote(*rule) for rule in RULES.values()])


def posterior(vote: Column, model: dict) -> Column:
    """Probability that a text with these votes is good."""
    # One array constant, so that every round runs the same compiled code.
    evidence = [math.log(g / b) for bad, good in model["rules"] for b, g in zip(bad, good)]
    table = F.array(*map(F.lit, [*evidence, math.log(model["good_share"] / (1 - model["good_share"]))]))
    total = F.get(table, F.lit(len(evidence)))
    for j in range(len(model["rules"])):
        total = total + F.get(table, F.get(vote, F.lit(j)) + 3 * j)
    return 1 / (1 + F.exp(-total))


def fit_rules(ballots: DataFrame) -> dict:
    """Share of good texts and each rule's vote shares on bad and on good texts.

    ``ballots`` has a row per text with its ``votes``.  They are counted by
    pattern, of which there are at most 3 to the number of rules, and each round
    of expectation-maximisation is one aggregate over these counts.
    """
    patterns = checkpoint_reliably(ballots.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    model = {"good_share": GOOD_SHARE, "rules": [(PRIOR["bad"], PRIOR["good"])] * len(RULES)}
    for _ in range(ROUNDS):
        good = F.col("n") * posterior(F.col("votes"), model)
        sums = (
            patterns.select("n", good.alias("good"), F.posexplode("votes").alias("rule", "vote"))
            .groupBy("rule", "vote")
            .agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
            .collect()
        )
        if not sums:
            break
        cast = {(row["rule"], row["vote"]): (row["n"] - row["good"], row["good"]) for row in sums}
        bad_total, good_total = (sum(cast.get((0, v), (0, 0))[side] for v in range(3)) for side in (0, 1))

        def shares(rule: int, side: int, total: float, prior: tuple) -> tuple:
            return tuple((cast.get((rule, v), (0, 0))[side] + PRIOR_TEXTS * prior[v]) / (total + PRIOR_TEXTS) for v in range(3))

        rules = [(shares(j, 0, bad_total, PRIOR["bad"]), shares(j, 1, good_total, PRIOR["good"])) for j in range(len(RULES))]
        share = (good_total + PRIOR_TEXTS * GOOD_SHARE) / (bad_total + good_total + PRIOR_TEXTS)
        settled = abs(share - model["good_share"]) < 1e-6
        model = {"good_share": share, "rules": rules}
        if settled:
            break
    return model


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, verdict and probability of quality for every row.

    ``kept`` is false where the base rules fail, else whether the text is more
    likely good than bad.  Null and empty texts fail; every row gives one row.
    """
    counted = checkpoint_reliably(docs.select(F.col(key), text_counts(F.col(text)).alias("_c")))
    model = fit_rules(counted.select(votes(F.col("_c")).alias("votes")))
    quality = posterior(votes(F.col("_c")), model)
    return counted.select(key, "_c.*", base_failed(F.col("_c")).alias("base_failed"), quality.alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is judged good, columns as they were."""
    name = unused_name(docs, "_counts")
    counted = docs.withColumn(name, text_counts(F.col(text)))
    model = fit_rules(counted.select(votes(F.col(name)).alias("votes")))
    good = ~base_failed(F.col(name)) & (posterior(votes(F.col(name)), model) >= 0.5)
    return counted.where(good).drop(name)
