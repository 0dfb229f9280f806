"""The mixture of sources against a plain version, on small texts made up for these tests."""

from __future__ import annotations

import collections
import re

import pytest

from chainbook.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies string, _of int, _rate int"


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, "c", 1, 2) for i, (text, source) in enumerate(rows)], SCHEMA)


def plain_targets(sizes: dict, weights, most) -> dict:
    """Share by weight, stop the sources above their limit, and share again what they leave."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = float(sum(sizes.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not above:
            return targets | {s: level * weight[s] for s in open_}
        for source in above:
            targets[source] = most * sizes[source]
            left -= targets[source]
        open_ -= above
    return targets


ROWS = [
    *[("a b  c\n" * 40, "hot")] * 30,
    *[("x\x85y é 字 z", "Ö")] * 7,
    *[("one", "b")] * 3,
    ("", "empty"), (None, "empty"), (" \t\r\n", "empty"),
    ("no source", None), (None, None), ("\U0001F600 a", "\U0001F600"), ("private use", "￮"),
]


def test_targets_and_copies_match_plain_version(spark):
    sizes = collections.Counter({s: 0 for _, s in ROWS})
    for text, source in ROWS:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes, mixing.WEIGHTS, mixing.MOST_REPEATS)
    plan = mixing.mixture_plan(table(spark, ROWS)).collect()
    assert len(plan) == len(ROWS)
    for row in plan:
        text, source = ROWS[row["doc_id"]]
        rate = targets[source] / sizes[source] if sizes[source] else 0.0
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] in (int(rate + 1e-9), int(rate - 1e-9) + 1)


def test_taken_words_come_near_the_targets(spark):
    rows = [("w " * (1 + i % 9), f"s{i % 4}") for i in range(40_000)]
    taken, target = collections.Counter(), {}
    for row in mixing.mixture_plan(table(spark, rows)).collect():
        taken[rows[row["doc_id"]][1]] += row["size"] * row["copies"]
        target[rows[row["doc_id"]][1]] = row["target"]
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.002)


def test_long_documents_keep_their_source_near_its_target(spark):
    # Lengths fall like 1/n, so the longest document holds a seventh of its source.
    rows = [("w " * (20_000 // (1 + i // 3)), f"s{i % 3}") for i in range(1800)]
    taken, target = collections.Counter(), {}
    for row in mixing.mixture_plan(table(spark, rows)).collect():
        taken[rows[row["doc_id"]][1]] += row["size"] * row["copies"]
        target[rows[row["doc_id"]][1]] = row["target"]
    assert all(abs(taken[source] - target[source]) <= 20_000 for source in target)


def test_mixture_repeats_rows_as_planned(spark):
    docs = table(spark, ROWS)
    planned = {r["doc_id"]: r["copies"] for r in mixing.mixture_plan(docs).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    once = collections.Counter(r["doc_id"] for r in mixed.collect())
    assert once == collections.Counter({k: n for k, n in planned.items() if n})
    assert once == collections.Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())


def test_empty_table(spark):
    assert mixing.mixture_plan(table(spark, [])).count() == 0
    assert mixing.mix_sources(table(spark, [])).count() == 0
