"""Periodic runs against a search over every period, on texts made up for these tests."""

from __future__ import annotations

import random
import time

from chainbook.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch by trying each period at each start."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        for start in range(n):
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            size = end - start
            if size < max(6, 4 * period) or (start and start + period <= n and words[start - 1] == words[start - 1 + period]):
                continue
            if not any(all(words[start + j] == words[start + j + p] for j in range(size - p)) for p in range(1, period)):
                found.append((start, size, period))
    return sorted(found)


def repetitive_text(seed: int) -> list[bytes]:
    draw, words = random.Random(seed), []
    while len(words) < 5 + seed % 50:
        unit = draw.choices([b"a", b"b", b"c"][: draw.randint(1, 3)], k=draw.randint(1, 5))
        words += unit * draw.choice([1, 1, 2, 4, 5, 9])
    return words


def test_automaton_finds_every_run():
    for seed in range(1500):
        words = repetitive_text(seed)
        expected = plain_runs(words)
        assert sorted(periodic_runs.runs_of(words)) == expected
        assert periodic_runs.text_runs(words) == expected


def test_rows_and_collapsed_texts(spark, documents):
    texts = [None, "", " \n", "a", "a " * 6, "x\x85 " * 5, "A b\ta\nb " * 9, *[" ".join(w.decode() for w in repetitive_text(s)) for s in range(60)]]
    docs = documents([*enumerate(texts), (3, "a"), (None, "b b b b b b c")]).toDF("doc_id", "text", "runs", "collapsed", "key")
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "b b b b b b c" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        repeats = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_empty_table(documents):
    assert periodic_runs.find_runs(documents([])).count() == 0


def test_long_repetitive_texts_take_near_linear_time():
    for words in ([b"a"] * 200_000, [b"%d" % (i % 5000) for i in range(200_000)]):
        began = time.process_time()
        assert len(periodic_runs.text_runs(words)) == 1
        assert time.process_time() - began < 20
