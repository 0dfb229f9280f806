"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one rest.  Full
pieces are sequences of their own; the rests are packed.  Each partition packs
its pieces by best-fit decreasing and computes lower bounds on the number of
sequences it needs from dual feasible functions.  As many of its
emptiest sequences as exceed the bound, at least one, are opened again.  Their
pieces are exchanged between partitions and packed again, by at most half as
many partitions each round, until one partition is left.

Best fit leaves no two sequences that would fit into one, so the bound is above
half of a partition's sequences and fewer than half of two or more are opened.
Partitions therefore do not outgrow those of the first round.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainbook.llm.text import text_bytes
from chainbook.operators.ranking import checkpoint_reliably

PIECES_PER_PARTITION = 20_000
# Dual feasible functions that round sizes to multiples of 1/k, for these k.
ROUNDINGS = range(1, 33)
# Words with the Unicode white space before them.  No token reaches from a word into the space after it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Latin words without an apostrophe, and the parts into which the usual byte-level rule cuts them.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SIMPLE = re.compile(f"[ \n]?[!-&(-~{LATIN}]+")
PARTS = re.compile(f"\n| ?[{LATIN}]+| ?[0-9]+| ?[^{LATIN}0-9 \n]+")
# Byte-level vocabularies write bytes that cannot be seen as characters from 256 on.
SHOWN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# How many words a worker remembers the ids of, and the longest of them.
KNOWN_WORDS, LONGEST_KNOWN = 500_000, 32


def _shown(part: str) -> str:
    return part.encode().decode("latin-1").translate(SHOWN)


class KnownWords(dict):
    """Ids of words, as unsigned integers of four bytes, each looked up when it first comes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.cut = tokenizer, tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
        self.parts: dict[str, bytes] = {}
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        # Words with a special token's string take a whole encoding, and all do where a normalizer may change them.
        self.whole = re.compile("" if tokenizer.normalizer else "|".join(added) or "(?!)")
        sample = "\nab12?!Éà 3 .ß"
        self.usual = [part for part, _ in self.cut(sample)] == list(map(_shown, PARTS.findall(sample)))

    def __missing__(self, word: str) -> bytes:
        if self.whole.search(word):
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif self.usual and SIMPLE.fullmatch(word):
            found = b"".join([self.parts.get(part) or self._part(part) for part in PARTS.findall(word)])
        else:
            found = b"".join([self._ids(part) for part, _ in self.cut(word)])
        if len(word) <= LONGEST_KNOWN and len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def _part(self, part: str) -> bytes:
        found = self._ids(_shown(part))
        if len(part) <= LONGEST_KNOWN and len(self.parts) < KNOWN_WORDS:
            self.parts[part] = found
        return found

    def _ids(self, part: str) -> bytes:
        """Ids of a part that the tokenizer does not cut; the model alone spares the bookkeeping of a whole encoding."""
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()


class TextEncoder:
    """Ids of whole texts by a byte-level tokenizer that mostly encodes every distinct word once."""

    def __init__(self, path: str):
        # Spark gives every task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.known = KnownWords(Tokenizer.from_file(path))

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned integers of four bytes, special tokens' strings as their ids."""
        return b"".join(map(self.known.__getitem__, WORDS.findall(text)))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``length``.

    Returns ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32``.  Only the
    first piece may be shorter than ``length``.  A null text is the end id alone.
    """

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode, out = text_encoder(tokenizer).encode, []
        end = array("I", [end_id]).tobytes()
        for text in texts:
            ids = encode(text.decode("utf-8", "replace")) + end
            total = len(ids) // 4
            bounds = [0, *range(total % length or length, total + 1, length)]
            out.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(memoryview(ids)[4 * a : 4 * b])}
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            )
        return pd.Series(out)

    return docs.select(F.col(key), F.explode(cut(text_bytes(text))).alias("_p")).select(key, "_p.*")


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and how full each bin is.

    Items go, largest first, into the fullest bin that still has room.
    """
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(fill), capacity
            fill.append(0)
        bins[item], offsets[item] = at, fill[at]
        fill[at] += size
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def bins_needed(sizes: np.ndarray, capacity: int) -> int:
    """Largest lower bound that two families of dual feasible functions give.

    One counts items above ``capacity - e`` as full bins and leaves out those
    below ``e``; the other rounds sizes to multiples of ``1/k`` of a bin.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    x = np.arange(capacity + 1, dtype=np.int64)
    volume = np.concatenate(([0], np.cumsum(count * x)))  # volume[i]: of the sizes below i
    items = np.concatenate(([0], np.cumsum(count)))
    e = np.arange(capacity // 2 + 1)
    large = items[-1] - items[capacity - e + 1]
    needed = (large * capacity + volume[capacity - e + 1] - volume[e] + capacity - 1) // capacity
    best = int(needed.max())
    for k in ROUNDINGS:
        scaled = np.where((k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity)
        best = max(best, int(-(-int((count * scaled).sum()) // (k * capacity))))
    return best


def _packer(capacity: int, number: int, final: bool):
    """Packs one partition in round ``number`` and marks the pieces to exchange, none if ``final``."""

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_item", ignore_index=True)
        sizes = part["size"].to_numpy()
        bins, offsets, fill = best_fit_decreasing(sizes, capacity)
        if final:
            opened = np.zeros(len(fill), bool)
        else:
            opened = np.zeros(len(fill), bool)
            opened[np.argsort(fill, kind="stable")[: max(1, len(fill) - bins_needed(sizes, capacity))]] = True
        first = (number << 56) + (int(part["_group"].iloc[0]) << 24)
        return pd.DataFrame(
            {"_item": part["_item"], "size": sizes, "sequence_id": first + bins, "offset": offsets, "open": opened[bins]}
        )

    return packed


def pack(items: DataFrame, capacity: int, size: str = "length", per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of at most ``capacity`` tokens each.

    Offsets fill a sequence from 0 without gaps.  Rows as long as a sequence are
    not packed.  Repeated rows are packed each for itself.
    """
    # The checkpoint fixes the numbers that tell the rows apart.
    items = checkpoint_reliably(items.withColumn("_item", F.monotonically_increasing_id()))
    full = items.where(F.col(size) == capacity).select(
        *items.columns, (-1 - F.col("_item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    left = items.where(F.col(size) < capacity).select("_item", F.col(size).cast("long").alias("size"))
    placed, rounds, groups = [], 0, None
    while rows := left.count():
        needed = -(-rows // per_partition)
        groups = needed if groups is None else min(needed, -(-groups // 2))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("_item", F.lit(rounds)), F.lit(groups)))
        packed = checkpoint_reliably(
            dealt.groupBy("_group").applyInPandas(_packer(capacity, rounds, groups == 1), "_item long, size long, sequence_id long, offset long, open boolean")
        )
        placed.append(packed.where("not open").select("_item", "sequence_id", "offset"))
        left = packed.where("open").select("_item", "size")
        rounds += 1
    result = full
    if placed:
        found = placed[0]
        for more in placed[1:]:
            found = found.unionByName(more)
        result = full.unionByName(items.join(found, "_item").select(*items.columns, "sequence_id", "offset"))
    return result.drop("_item")


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's pieces with the sequence and offset at which they stand.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on every worker.
    An empty table gives an empty result.
    """
    return pack(token_pieces(docs, tokenizer, length, end_id, key, text), length)
