"""Sampled subword segmentations without repeats, and decoding.

All segmentations of a text into vocabulary pieces form a lattice.  Each has a
probability, the product of its pieces', and a Gumbel-perturbed log-probability;
the ``k`` largest perturbed values are ``k`` distinct segmentations sampled
without replacement.  A best-first search finds them without listing the rest:
the space of segmentations is kept in regions, each with the perturbed value of
its best member.  The best region yields its member and is split by the step at
which others leave it.

Pieces never cross from a word into the next space, so each distinct word's
lattice is built once per batch.  Each draw is made for all texts of a batch
together, on arrays that hold their steps in a row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chainbook.llm.text import text_bytes

# Spaces with the word behind them, or the spaces that end a text.
UNIT = re.compile(r" *[^ ]+| +")
SPACE = "▁"  # stands for a space in the vocabulary
CHARACTERS_AT_ONCE = 1_000_000
LEADING_BITS = 20
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
FOUND = "draw int, ids array<int>, log_prob double, perturbed double, inclusion double"
NAMES = [column.split()[0] for column in FOUND.split(", ")]
LEAST_LOG = np.log(1e-300)


class Vocabulary:
    """Pieces of a SentencePiece model with log-probabilities that fall with rank, after Zipf's law."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ranked = sorted(normal, key=lambda i: -model.get_score(i))
        weight = np.zeros(size)
        weight[ranked] = -np.log(np.arange(1, len(ranked) + 1) + 1.0)
        self.byte_weight = -np.log(len(ranked) + 2.0)
        scale = np.log(np.exp(weight[ranked]).sum() + 256 * np.exp(self.byte_weight))
        self.weight, self.byte_weight = weight - scale, self.byte_weight - scale
        self.spelling = {i: model.id_to_piece(i).replace(SPACE, " ") for i in normal}
        # Hash of every beginning of a piece, with the piece's number where it is whole.
        known: dict[int, int] = {}
        for number, piece in self.spelling.items():
            for end in range(1, len(piece)):
                known.setdefault(_hash(piece[:end]), -1)
            known[_hash(piece)] = number
        hashes = np.array(list(known), np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.array(list(known.values()), np.int64)[order]
        # Where the hashes with the same leading bits begin; few share them.
        self.leading = np.searchsorted(self.hashes, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS))
        self.steps = int(np.bincount((self.hashes >> np.uint64(64 - LEADING_BITS)).astype(np.int64)).max())

    def find(self, value: np.ndarray) -> np.ndarray:
        """Place of each hash, or of the next larger one, among the known ones."""
        at = self.leading[(value >> np.uint64(64 - LEADING_BITS)).astype(np.int64)]
        last = len(self.hashes) - 1
        for _ in range(self.steps):
            at = np.minimum(at, last)
            at += self.hashes[at] < value
        return np.minimum(at, last)

    def decode(self, ids) -> str:
        """The text that a segmentation spells, without the space put before it."""
        out = b"".join(
            self.spelling[i].encode() if i in self.spelling else bytes([i - self.first_byte]) for i in map(int, ids)
        )
        return out.decode("utf-8", "replace")[1:]


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * int(HASH_STEP) & 0xFFFFFFFFFFFFFFFF
    return value


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lattice:
    """Pieces of many words: edges between character positions, with probabilities.

    Positions are numbered by the characters left to the word's end, and edges
    sorted by their start and length.  ``share`` is an edge's probability among
    those of its start, given all ways to finish the word from its end.
    """

    def __init__(self, units: list[str], words: Vocabulary):
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.uint64)
        # With the longest words first, those that reach a given distance from the end are the first ones.
        longest = np.argsort(-lengths, kind="stable")
        place = np.empty(len(units), np.int64)
        place[longest] = np.arange(len(units))
        reach = np.searchsorted(-lengths[longest], -np.arange(int(lengths.max(initial=0)) + 1), side="right")
        level = np.concatenate(([0], np.cumsum(reach)))
        self.begin, self.end = level[lengths] + place, place

        # A position's character and, by ``level``, its distance from the end and its word.
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
        word = np.repeat(place, lengths)
        position = level[left] + word
        count = np.zeros(int(level[-1]), np.int64)
        found = []
        active, value, size = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0
        while len(active):
            value = (value + codes[active + size] + np.uint64(1)) * HASH_STEP
            size += 1
            at = words.find(value)
            known = words.hashes[at] == value
            number = np.where(known, words.numbers[at], -1)
            start = active
            if size == 1:
                # A character without a piece of its own can be spelt in bytes; -1 minus its code stands for them.
                number = np.where(number >= 0, number, -1 - codes.astype(np.int64))
            else:
                whole = number >= 0
                start, number = active[whole], number[whole]
            source = position[start]
            found.append((source, level[left[start] - size] + word[start], number, count[source]))
            count[source] += 1
            longer = known & (left[active] > size)
            active, value = active[longer], value[longer]

        self.last = np.cumsum(count)
        self.first = self.last - count
        edges = int(count.sum())
        self.target, self.number = np.empty(edges, np.int64), np.empty(edges, np.int64)
        for source, target, number, rank in found:
            edge = self.first[source] + rank
            self.target[edge], self.number[edge] = target, number
        self.source = np.repeat(np.arange(len(count)), count)
        weight = words.weight[np.maximum(self.number, 0)]
        spelt = np.flatnonzero(self.number < 0)
        weight[spelt] = _width(-1 - self.number[spelt]) * words.byte_weight
        # Positions are finished from the word's end backwards, all words side by side.
        total = np.zeros(len(count))
        for a, b in zip(level[1:], level[2:]):
            low, high = self.first[a], self.last[b - 1]
            weight[low:high] += total[self.target[low:high]]
            total[a:b] = np.logaddexp.reduceat(weight[low:high], self.first[a:b] - low)
        self.log_share = weight - total[self.source]
        self.share = np.exp(self.log_share)
        self.log_share = np.maximum(self.log_share, LEAST_LOG)
        self.sum = np.concatenate(([0.0], np.cumsum(self.share)))

    def draw(self, at: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge from each position, drawn by its share."""
        low, edge = self.first[at], self.last[at]
        start = self.sum[low]
        goal = start + uniform * (self.sum[edge] - start)
        edge -= 1
        # A position has few edges and the longest are the likeliest, so stepping down beats a search among all.
        beyond = np.flatnonzero((self.sum[edge] > goal) & (edge > low))
        while len(beyond):
            edge[beyond] -= 1
            here = edge[beyond]
            beyond = beyond[(self.sum[here] > goal[beyond]) & (here > low[beyond])]
        return edge


def _width(codes: np.ndarray) -> np.ndarray:
    """Bytes that each character takes in UTF-8."""
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)


def _mix(value: np.ndarray, part) -> np.ndarray:
    with np.errstate(over="ignore"):
        value = (value ^ np.asarray(part).astype(np.uint64)) * HASH_STEP
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _uniform(value: np.ndarray, *parts) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the arguments alone."""
    for part in parts:
        value = _mix(value, part)
    return ((value >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)


def _gumbel(uniform: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform))


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each start on, one range after the other."""
    ends = np.cumsum(count)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + count, count)


def _finish(lattice: Lattice, at: np.ndarray, goal: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw edges from positions ``at`` to their words' ends; returns them word by word, and how many each has."""
    count, steps = np.zeros(len(at), np.int64), []
    alive = np.flatnonzero(at != goal)
    at, goal, seed = at[alive], goal[alive], seed[alive]
    while len(alive):
        drawn = lattice.draw(at, _uniform(seed, len(steps)))
        steps.append((alive, drawn))
        count[alive] += 1
        at = lattice.target[drawn]
        on = np.flatnonzero(at != goal)
        alive, at, goal, seed = alive[on], at[on], goal[on], seed[on]
    begin = np.cumsum(count) - count
    edges = np.empty(int(count.sum()), np.int64)
    for step, (places, drawn) in enumerate(steps):
        edges[begin[places] + step] = drawn
    return edges, count


class _Paths:
    """One drawn segmentation of each of many texts, and the regions that leave it at each step.

    ``text`` has the texts' numbers, ``begin`` and ``length`` where each one's steps
    stand in ``edges`` and ``units``.  Regions are open from step ``since`` on, where
    the edges in ``barred`` (-1: none) are taken already.
    """

    def __init__(self, lattice, text, length, edges, units, value, seeds, draw, since, barred):
        self.text, self.length, self.edges, self.units = text, length, edges, units
        self.value, self.since, self.barred = value, since, barred
        self.begin = np.cumsum(length) - length
        logs = lattice.log_share[edges]
        self.log_prob = np.add.reduceat(logs, self.begin)
        before = np.cumsum(logs) - logs
        self.opened = length - since
        self.open = np.cumsum(self.opened) - self.opened  # where each text's regions begin
        at = _ranges(self.begin + since, self.opened)
        edge = edges[at]
        source = lattice.source[edge]
        others, count = 1 - lattice.share[edge], lattice.last[source] - lattice.first[source] - 1
        others[self.open] -= np.where(barred >= 0, lattice.share[barred], 0.0).sum(axis=1)
        count[self.open] -= (barred >= 0).sum(axis=1)
        mass = before[at] - np.repeat(before[self.begin], self.opened) + np.log(np.maximum(others, 1e-300))
        seed = np.repeat(_mix(_mix(seeds, 1 << 20), draw), self.opened)
        step = _ranges(since, self.opened)
        self.region = np.where(count > 0, mass + _gumbel(_uniform(seed, step)), -np.inf)
        self.rank()

    def rank(self) -> None:
        """Find each text's best region; its best value lies below that of the region it was cut from."""
        self.top = np.maximum.reduceat(self.region, self.open)
        self.best = -np.logaddexp(-self.value, -self.top)

    def enter(self, rows: np.ndarray, lattice: Lattice, seeds: np.ndarray, draw: int):
        """Close the best regions of some texts; returns the step of each, an edge drawn there and those taken."""
        at = _ranges(self.open[rows], self.opened[rows])
        row = np.repeat(np.arange(len(rows)), self.opened[rows])
        hits = np.flatnonzero(self.region[at] == self.top[rows][row])
        hits = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
        step = at[hits] - self.open[rows] + self.since[rows]
        self.region[at[hits]] = -np.inf
        left = self.edges[self.begin[rows] + step]
        barred = np.where((step == self.since[rows])[:, None], self.barred[rows], -1)
        barred = np.concatenate([barred, left[:, None]], axis=1)
        # One of the edges that leave here, but for those already taken.
        source = lattice.source[left]
        first, last = lattice.first[source], lattice.last[source]
        edge = first[:, None] + np.arange(int((last - first).max()))
        free = edge < last[:, None]
        for taken in barred.T:
            free &= edge != taken[:, None]
        share = np.cumsum(np.where(free, lattice.share[np.minimum(edge, last[:, None] - 1)], 0.0), axis=1)
        beyond = free & (share > (_uniform(seeds, 3, draw, step) * share[:, -1])[:, None])
        final = free.shape[1] - 1 - free[:, ::-1].argmax(axis=1)
        return step, first + np.where(beyond.any(axis=1), beyond.argmax(axis=1), final), barred


def _draw_paths(lattice: Lattice, units: np.ndarray, counts: np.ndarray, seeds: np.ndarray, k: int):
    """Up to ``k`` distinct paths through each text's words, and the best value left outside them.

    ``units`` has the words of all texts, ``counts`` how many each text has, one at least.
    """
    texts = np.arange(len(counts))
    begin = np.cumsum(counts) - counts
    found: list[_Paths] = []
    best = np.full((k, len(counts)), -np.inf)
    # First the whole space is entered, then of each text the best region left.
    text, value, since = texts, _gumbel(_uniform(seeds, 7)), np.zeros(len(counts), np.int64)
    barred = np.full((len(counts), 0), -1)
    head_edges = head_units = np.zeros(0, np.int64)
    heads, unit, entered = since, since, None
    for draw in range(1, k + 1):
        tails = counts[text] - unit
        ordinal = _ranges(unit, tails)
        word = units[_ranges(begin[text] + unit, tails)]
        at = lattice.begin[word]
        if entered is not None:
            at[np.cumsum(tails) - tails] = lattice.target[entered]
        seed = _mix(np.repeat(_mix(seeds[text], draw), tails), ordinal)
        edges, steps = _finish(lattice, at, lattice.end[word], seed)
        tail = np.add.reduceat(steps, np.cumsum(tails) - tails)
        length = heads + tail
        start = np.cumsum(length) - length
        path_edges, path_units = np.empty((2, int(length.sum())), np.int64)
        to = _ranges(start, heads)
        path_edges[to], path_units[to] = head_edges, head_units
        to = _ranges(start + heads, tail)
        path_edges[to], path_units[to] = edges, np.repeat(ordinal, steps)
        found.append(_Paths(lattice, text, length, path_edges, path_units, value, seeds[text], draw, since, barred))
        best[draw - 1, text] = found[-1].best

        outside = best.max(axis=0)
        if draw == k:
            break
        chosen = best.argmax(axis=0)
        parts = []
        for number, paths in enumerate(found):
            rows = np.flatnonzero((chosen[paths.text] == number) & (outside[paths.text] > -np.inf))
            if not len(rows):
                continue
            step, edge, taken = paths.enter(rows, lattice, seeds[paths.text[rows]], draw)
            paths.rank()
            best[number, paths.text] = paths.best
            at = _ranges(paths.begin[rows], step + 1)
            head = paths.edges[at]
            head[np.cumsum(step + 1) - 1] = edge
            taken = np.pad(taken, ((0, 0), (0, draw - taken.shape[1])), constant_values=-1)
            last = paths.units[paths.begin[rows] + step]
            parts.append((paths.text[rows], outside[paths.text[rows]], step, edge, taken, last, head, paths.units[at]))
        if not parts:
            break
        text, value, since, entered, barred, unit, head_edges, head_units = map(np.concatenate, zip(*parts))
        heads = since + 1
    return found, outside


def _drawn(texts: list[str], seeds: np.ndarray, words: Vocabulary, k: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Up to ``k`` distinct segmentations of each text as columns, with the text's number for each.

    Those of a text follow each other; ``ids`` are all pieces in a row and ``size`` how many each one has.
    """
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    spelt = [list(map(numbers.__getitem__, UNIT.findall(" " + t))) if t else [] for t in texts]
    counts = np.fromiter(map(len, spelt), np.int64, len(texts))
    filled, empty = np.flatnonzero(counts), np.flatnonzero(counts == 0)
    # An empty text has the empty segmentation only.
    none, one = np.zeros(len(empty)), np.ones(len(empty))
    columns = [(empty, one.astype(np.int32), none, none, one, none.astype(np.int64))]
    ids = [np.zeros(0, np.int32)]
    if len(filled):
        lattice = Lattice(list(numbers), words)
        units = np.fromiter(chain.from_iterable(spelt), np.int64, int(counts.sum()))
        seeds = np.asarray(seeds).astype(np.int64).view(np.uint64)[filled]
        found, outside = _draw_paths(lattice, units, counts[filled], seeds, k)
        for draw, paths in enumerate(found, 1):
            # The best value left outside is the threshold that the drawn ones passed.
            limit = outside[paths.text]
            chance = -np.expm1(-np.exp(np.minimum(paths.log_prob - limit, 50.0)))
            chance[limit == -np.inf] = 1.0
            pieces, size = _ids(lattice.number[paths.edges], paths.begin, words)
            ids.append(pieces)
            number = np.full(len(size), draw, np.int32)
            columns.append((filled[paths.text], number, paths.log_prob, paths.value, chance, size))
    text, draw, log_prob, perturbed, inclusion, size = map(np.concatenate, zip(*columns))
    order = np.lexsort((draw, text))
    ids = np.concatenate(ids)[_ranges((np.cumsum(size) - size)[order], size[order])]
    out = {"draw": draw, "log_prob": log_prob, "perturbed": perturbed, "inclusion": inclusion, "size": size}
    return text[order], {name: column[order] for name, column in out.items()} | {"ids": ids}


def segmentations(texts: list[str], seeds: np.ndarray, words: Vocabulary, k: int) -> list[list[dict]]:
    """Up to ``k`` distinct segmentations of each text, likelier ones more often first."""
    text, found = _drawn(texts, seeds, words, k)
    ids = np.split(found.pop("ids"), np.cumsum(found.pop("size"))[:-1])
    out: list[list[dict]] = [[] for _ in texts]
    for i, pieces, *values in zip(text.tolist(), ids, *(column.tolist() for column in found.values())):
        out[i].append({"ids": pieces, **dict(zip(found, values))})
    return out


def _ids(numbers: np.ndarray, begin: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces with spelt characters as bytes, and how many there are from each place in ``begin`` to the next."""
    width = np.ones(len(numbers), np.int64)
    spelt = np.flatnonzero(numbers < 0)
    codes = -1 - numbers[spelt]
    width[spelt] = _width(codes)
    ids = np.repeat(numbers, width)
    spelling = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ids < 0] = np.frombuffer(spelling, np.uint8).astype(np.int64) + words.first_byte
    return ids.astype(np.int32), np.add.reduceat(width, begin)


def sample_segmentations(docs: DataFrame, model: str, k: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``k`` distinct segmentations of every row's text, or all where there are fewer.

    ``ids`` are the pieces, ``log_prob`` the segmentation's log-probability,
    ``perturbed`` the value by which it was chosen and ``inclusion`` its chance to
    be among the drawn, given the best value outside.  Draws depend on the key
    and the text alone.  A null or empty text has the empty segmentation only.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), text_bytes(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def drawn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)
        for part in parts:
            share = np.cumsum(pc.binary_length(part["text"]).to_numpy(zero_copy_only=False)) // CHARACTERS_AT_ONCE
            cuts = np.flatnonzero(np.diff(share, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                some = part.slice(a, b - a)
                texts = [x.decode("utf-8", "replace") for x in some["text"].to_pylist()]
                text, found = _drawn(texts, some["seed"].to_numpy(), words, k)
                ends = np.concatenate(([0], np.cumsum(found.pop("size")))).astype(np.int32)
                found["ids"] = pa.ListArray.from_arrays(ends, found["ids"])
                columns = [pa.array(found[name]) for name in NAMES]
                yield pa.RecordBatch.from_arrays([*columns, some["key"].take(pa.array(text))], [*NAMES, "key"])

    return rows.mapInArrow(drawn, f"{FOUND}, key {kind}").select(F.col("key").alias(key), *NAMES)
