"""Toxic texts by a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into buckets.  Each
bucket has a weight and a short vector; the score adds the weights of a text's
buckets and the inner products of all their pairs, so that two terms harmless
on their own can count together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import fold, text_bytes, words

BUCKETS = 1 << 20
BEGINNINGS = (4, 5)
# Labelled rows to learn from.
TRAINING_ROWS = 12_000
# Standard errors by which a term's presence must shift the share of toxic texts.
LEAST_CONTRAST = 4.0
FACTORS = 4
STEPS = 300
RATE = 0.05
DECAY = 1e-3
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2


def term_buckets(text: bytes) -> np.ndarray:
    """Distinct buckets of a text's words and of the beginnings of its longer words."""
    distinct = set(words(text))
    found = {zlib.crc32(w) % BUCKETS for w in distinct}
    for size in BEGINNINGS:
        found.update(zlib.crc32(start, size) % BUCKETS for start in {w[:size] for w in distinct if len(w) > size})
    return np.fromiter(found, np.int64, len(found))


@dataclass
class FactorizationMachine:
    """Fitted parameters: ``places`` gives a bucket's row in ``weights`` and ``factors``, or -1."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        """Probability that a text with these buckets is toxic."""
        at = self.places[buckets]
        at = at[at >= 0]
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -40, 40))))


def _shifts(texts: list[np.ndarray], toxic: np.ndarray, terms: int) -> np.ndarray:
    """By how many standard errors each bucket's texts differ from all given ones in their share of toxic texts."""
    sizes = [len(text) for text in texts]
    held = np.concatenate(texts)
    seen = np.bincount(held, minlength=terms)
    bad = np.bincount(held, np.repeat(toxic, sizes), terms)
    share = toxic.mean()
    return np.abs(bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Buckets that shift the share of toxic texts, alone or beside one that does so alone.

    The second kind is judged among the texts that hold the first: a group's name
    says nothing by itself, but much where an insult stands.
    """
    # A term of n texts shifts the share by less than n standard errors.
    often = np.flatnonzero(np.bincount(np.concatenate(texts), minlength=BUCKETS) > LEAST_CONTRAST)
    places = np.full(BUCKETS, -1, np.int32)
    places[often] = np.arange(len(often))
    texts = [at[at >= 0] for at in (places[text] for text in texts)]
    alone = np.flatnonzero(_shifts(texts, toxic, len(often)) >= LEAST_CONTRAST)
    telling = np.zeros(len(often), bool)
    telling[alone] = True
    # Texts by the buckets that they hold.
    mine = [text[telling[text]] for text in texts]
    row = np.repeat(np.arange(len(texts)), [len(at) for at in mine])
    bucket = np.concatenate(mine)
    row = row[np.argsort(bucket, kind="stable")]
    for holders in np.split(row, np.cumsum(np.bincount(np.searchsorted(alone, bucket), minlength=len(alone)))[:-1]):
        if 0 < toxic[holders].sum() < len(holders):
            telling |= _shifts([texts[i] for i in holders], toxic[holders], len(often)) >= LEAST_CONTRAST
    return often[telling]


def _sums_of_runs(at: np.ndarray, sizes: np.ndarray):
    """Function that picks values at the places ``at`` and adds them up in runs of the given ``sizes``, none of them 0."""
    starts, picked = np.cumsum(sizes) - sizes, np.empty(len(at))
    if not len(at):
        return lambda values: np.zeros(0)
    return lambda values: np.add.reduceat(np.take(values, at, out=picked, mode="clip"), starts)


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> FactorizationMachine:
    """Fit by logistic loss with Adam over all rows at once.

    Only ``telling_terms`` take part: others would be learned by heart.  Without
    both labels the machine gives the share of toxic rows.
    """
    toxic = np.asarray(toxic, float)
    places = np.full(BUCKETS, -1, np.int32)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not 0 < toxic.sum() < len(toxic):
        return FactorizationMachine(places, bias, np.zeros(1), np.zeros((1, FACTORS)))
    chosen = telling_terms(texts, toxic)
    places[chosen] = np.arange(len(chosen))
    # Texts without such a term have nothing to add up; their score is the bias.
    chosen_of = [at[at >= 0] for at in (places[text] for text in texts)]
    held = np.array([len(at) for at in chosen_of])
    some, column = np.flatnonzero(held), np.concatenate(chosen_of).astype(np.intp)
    row = np.repeat(np.arange(len(some)), held[some])[np.argsort(column, kind="stable")]
    by_text, by_term = _sums_of_runs(column, held[some]), _sums_of_runs(row, np.bincount(column))

    random = np.random.default_rng(0)
    n, m = len(texts), len(chosen)
    # One array holds the weight and the factors of every term, a line each.
    theta = np.concatenate([np.zeros((m, 1)), random.normal(0, 0.05, (m, FACTORS))], axis=1).T.copy()
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        sums = np.stack([by_text(line) for line in theta])
        raw = np.full(n, bias)
        raw[some] += sums[0] + 0.5 * ((sums[1:] ** 2).sum(axis=0) - by_text((theta[1:] ** 2).sum(axis=0)))
        error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - toxic) / n
        # A factor's slope in a text is the sum of the other terms' factors.
        alone = by_term(error[some])
        slopes = [by_term(error[some] * line) - alone * own for line, own in zip(sums[1:], theta[1:])]
        gradient = np.stack([alone, *slopes]) + DECAY * theta / n**0.5
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        bias -= RATE * float(error.sum()) * 10
    theta = theta.T.copy()
    return FactorizationMachine(places, bias, theta[:, 0], theta[:, 1:])


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS
) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled texts outside the held-out fold, chosen by a hash of their key.

    Keys labelled more than once count as toxic if any label says so.
    """
    sample = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (fold(F.col(key), FOLDS) != HELD_OUT))
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(label).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(rows)
    )

    @F.pandas_udf("binary")  # far smaller on the driver than lists
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: np.sort(term_buckets(x)).astype("<i4").tobytes())

    # The sample has at most ``rows`` keys.
    found = (
        docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
        .join(F.broadcast(sample), "_key")
        .select("_key", "_toxic", buckets("_text").alias("_buckets"))
        .toPandas()
    )
    # Rows arrive in any order; sums of the fit depend on it in the last digits.
    found = found.assign(_size=found["_buckets"].map(len)).sort_values(["_key", "_size"], ignore_index=True)
    return fit([np.frombuffer(x, "<i4") for x in found["_buckets"]], found["_toxic"].to_numpy())


def scorer(machine: FactorizationMachine):
    """Pandas UDF from UTF-8 texts to their probability of being toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: machine.score(term_buckets(x))).astype(float)

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` of every row, the text alone deciding.

    A null text counts as empty and gets the score of a text without terms.
    """
    score = scorer(learn(docs, labels, key, text))
    return docs.select(
        F.col(key), (fold(F.col(key), FOLDS) == HELD_OUT).alias("held_out"), score(text_bytes(text)).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that are not predicted toxic, columns as they were."""
    score = scorer(learn(docs, labels, key, text))
    return docs.where(score(text_bytes(text)) < THRESHOLD)
