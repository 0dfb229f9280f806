"""Periodic runs of words: stretches such as "a b a b a b a b" and texts without them.

A suffix automaton reads a text word by word.  Its link tree is kept as a
link-cut tree whose paths join states with the same last occurrence.  Each new
word recolours the path from the whole prefix to the root.  A stretch of that
path, last seen ending ``d`` words earlier and spelling ``m`` words, shows that
the last ``m + d`` words repeat with period ``d``; where the next word breaks
the period, they are a run.  All runs of ``n`` words take ``O(n log^2 n)`` steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import text_bytes

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Every window of so many words inside a run stands twice or more in that run.
WINDOW = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUN = "array<struct<start: long, length: long, period: long>>"


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, in the order in which they end.

    A run has at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words, and
    neither neighbouring word extends it.  State 1 is the automaton's root and
    0 stands for no state.
    """
    length, link, moves = [0, 0], [0, 0], [{}, {}]
    # Splay trees, one per path, ordered by depth; ``seen`` holds at a tree's root.
    up, left, right, seen = [0, 0], [0, 0], [0, 0], [-1, -1]
    found, n, whole = [], len(words), 1

    def new_state(size: int, above: int, onward: dict) -> int:
        length.append(size)
        link.append(above)
        moves.append(onward)
        up.append(above)
        left.append(0)
        right.append(0)
        seen.append(-1)
        return len(length) - 1

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:
            seen[x] = seen[p]

    def splay(x: int) -> None:
        while True:
            p = up[x]
            if left[p] != x and right[p] != x:
                return
            g = up[p]
            if left[g] == p or right[g] == p:
                rotate(*((p, g) if (left[g] == p) == (left[p] == x) else (x, p)))
                p = up[x]
            rotate(x, p)

    for i, word in enumerate(words):
        state, at = new_state(i + 1, 1, {}), whole
        while at and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at:
            target = moves[at][word]
            if length[target] > length[at] + 1:
                # Strings of ``target`` up to this length get a state of their own, next above it on its path.
                splay(target)
                above = left[target]
                split = new_state(length[at] + 1, link[target], dict(moves[target]))
                left[split], left[target], up[split], link[target] = above, split, target, split
                if above:
                    up[above] = split
                while at and moves[at].get(word) == target:
                    moves[at][word] = split
                    at = link[at]
                target = split
            link[state] = up[state] = target
        whole = state

        below, at = state, up[state]
        while at:
            splay(at)
            distance = i - seen[at]
            if length[at] >= (LEAST_PERIODS - 1) * distance and length[at] + distance >= LEAST_WORDS:
                if i + 1 == n or words[i + 1] != words[i + 1 - distance]:
                    size = length[at] + distance
                    found.append((i + 1 - size, size, distance))
            if right[at]:
                seen[right[at]] = seen[at]
            right[at] = below
            below, at = at, up[at]
        seen[below] = i
    return found


def stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """``(first, end)`` of the parts of a text outside which no run can reach.

    They are the words covered by neighbouring windows that each stand twice or
    more in the text.  Equal hashes of different windows only add to them.
    """
    n = len(words) - WINDOW + 1
    if n < 2:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = hashes[:n].copy()
    for k in range(1, WINDOW):
        windows *= MULTIPLIER
        windows += hashes[k : k + n]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    marks = np.diff(np.isin(windows, repeated).astype(np.int8), prepend=0, append=0)
    return [(int(a), int(b) + WINDOW - 1) for a, b in zip(np.flatnonzero(marks == 1), np.flatnonzero(marks == -1))]


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every run of a text, by start and then period."""
    return sorted(
        (first + start, length, period)
        for first, end in stretches(words)
        if end - first >= LEAST_WORDS
        for start, length, period in runs_of(words[first:end])
    )


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run repeats after its first period."""
    if not runs:
        return words
    kept, at = [], 0
    # Repeats by where they begin; overlapping ones are cut once.
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, all ``runs`` and the ``collapsed`` text of every row.

    Words are runs of anything but ASCII white space and are numbered from 0.
    The collapsed text joins the words that stay by one space.  A null text
    counts as empty: it has no runs and collapses to an empty text.  Every row
    gives one row, repeated rows and null keys included.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for body in batch.column(1):
                words = body.as_py().split()
                found = text_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapsed(words, found)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary())], names=["key", "runs", "collapsed"]
            )

    rows = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, runs {RUN}, collapsed binary").select(
        F.col("key").alias(key), "runs", F.col("collapsed").cast("string").alias("collapsed")
    )
