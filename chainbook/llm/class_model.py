"""Log-probabilities of texts under a Brown class-based bigram model.

Every word belongs to one class.  A text's probability is that of its chain of
classes times that of each word within its class.  Exchange clustering finds
the classes: words move to the class that raises the likelihood of the corpus
most, given how often each class stands before and after them.

Frequent words, told by their share of all tokens, are exchanged in several
passes.  Every other word seen at least ``LEAST_COUNT`` times then joins the
class that fits its neighbours best; Spark gathers the neighbours and assigns the
words, so that the clustered vocabulary grows with the corpus, and the number of
classes with it.  Only words seen less often share one class for rare words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import fold, text_bytes
from chainbook.sources.files import stored

FOLDS, HELD_OUT = 5, 1
END = b""  # closes every text; no word is empty
# One in so many tokens is the least share of exchanged words, and of words with classes at hand.
EXCHANGED = 30_000
AT_HAND = 3_000_000
LEAST_COUNT = 3
PASSES = 6
TEXTS_AT_ONCE = 1000  # arrays over the words of more texts take much memory
BLOCK_BITS = 12  # counts travel in blocks of so many slots, as a power of two
TAIL = 0xFFFF  # stands in a text's classes for a word that is not at hand


def class_count(distinct: int) -> int:
    """Number of classes for a vocabulary, those of text ends (0) and rare words (1) included."""
    return 4 + round(4 * distinct**0.25)


def _pieces(rows):
    """``rows``, a table or array of texts, in pieces of ``TEXTS_AT_ONCE``; one empty piece if there are none."""
    return [rows[at : at + TEXTS_AT_ONCE] for at in range(0, max(len(rows), 1), TEXTS_AT_ONCE)]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words of all texts in a row, and the places among them where each text begins and the last one ends."""
    # These functions touch ASCII only, so that other bytes need not be valid text.
    texts = texts.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten().cast(pa.binary())
    # White space at either end of a text leaves an empty part.
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), _places(full, parts.offsets.to_numpy())


def _places(kept: pa.Array, places: np.ndarray) -> np.ndarray:
    """Where ``places`` in an array are once only its ``kept`` entries are left."""
    return np.append(np.int32(0), np.cumsum(kept, dtype=np.int32))[places]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, n = pa.chunked_array([_words(texts)[0] for texts in _pieces(batch["text"])]).value_counts().flatten()
            yield pa.record_batch({"word": words, "n": n})
            yield pa.record_batch({"word": pa.array([END]), "n": pa.array([batch.num_rows])})
    # Workers outlive their tasks, so they give back memory that they no longer use.
    pa.default_memory_pool().release_unused()


def _spelled(vocabulary: pa.Array):
    """Arrow UDF from texts to known words' numbers, 32 bits each and -1 for others, and those others themselves."""

    def piece(texts: pa.Array) -> pa.Array:
        words, places = _words(texts)
        numbers = pc.index_in(words, value_set=vocabulary)
        unknown = numbers.is_null()
        tail = pa.ListArray.from_arrays(_places(unknown, places), words.filter(unknown))
        packed = [None, pa.py_buffer(4 * places), pa.py_buffer(numbers.fill_null(-1).to_numpy())]
        return pa.StructArray.from_arrays([pa.Array.from_buffers(pa.binary(), len(texts), packed), tail], ["ids", "tail"])

    @F.arrow_udf("struct<ids: binary, tail: array<binary>>")
    def spelled(texts: pa.Array) -> pa.Array:
        found = pa.concat_arrays([piece(some) for some in _pieces(texts)])
        pa.default_memory_pool().release_unused()
        return found

    return spelled


def _class_chain(ids: Iterable[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and classes of all texts in a row, each text closed by the end token, number 0."""
    end = bytes(4)
    numbers = np.frombuffer(end + b"".join(x for text in ids for x in (text, end)), np.int32)
    return numbers, classes[numbers]


def _neighbours(classes: np.ndarray, size: int, exchanged: int):
    """Counts of the ``size`` classes around each exchanged word, and of pairs of classes behind the last word.

    Each row holds those of one block of slots: every count that is not zero, with its place in the block.
    """

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        beside = np.zeros(exchanged * 2 * size, np.int64)
        pairs = np.zeros(size * size, np.int64)
        for part in itertools.chain.from_iterable(map(_pieces, parts)):
            numbers, chain = _class_chain(part["ids"], classes)
            pairs += np.bincount(chain[:-1] * size + chain[1:], minlength=len(pairs))
            inner = np.flatnonzero((numbers[1:-1] > 0) & (numbers[1:-1] < exchanged)) + 1
            at = numbers[inner].astype(np.int64) * 2 * size
            beside += np.bincount(at + chain[inner - 1], minlength=len(beside))
            beside += np.bincount(at + size + chain[inner + 1], minlength=len(beside))
        both = np.concatenate([beside, pairs])
        slots = np.flatnonzero(both)
        packed = (both[slots] << BLOCK_BITS) + slots % (1 << BLOCK_BITS)
        blocks, begins = np.unique(slots >> BLOCK_BITS, return_index=True)
        ends = [*begins[1:], len(slots)]
        yield pd.DataFrame({"block": blocks, "counts": [packed[a:b].tobytes() for a, b in zip(begins, ends)]})

    return counted


def _add_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of all counts of each block, one for every slot."""
    sums: dict[int, np.ndarray] = {}
    for part in parts:
        for block, counts in zip(part["block"], part["counts"]):
            packed = np.frombuffer(counts, np.int64)
            total = sums.setdefault(block, np.zeros(1 << BLOCK_BITS, np.int64))
            total[packed % (1 << BLOCK_BITS)] += packed >> BLOCK_BITS
    if sums:
        yield pd.DataFrame({"block": list(sums), "counts": [total.tobytes() for total in sums.values()]})


def neighbour_counts(learning: DataFrame, classes: np.ndarray, size: int, exchanged: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each class stands before and after each exchanged word, and each pair of classes side by side.

    Spark adds the counts up in blocks, so that the driver gets little more than the arrays it returns.
    """
    found = (
        learning.mapInPandas(_neighbours(classes, size, exchanged), "block long, counts binary")
        .repartition("block")
        .mapInPandas(_add_blocks, "block long, counts binary")
        .toArrow()
    )
    length = exchanged * 2 * size + size**2
    slots = np.zeros((-(-length >> BLOCK_BITS), 1 << BLOCK_BITS), np.int64)
    for block, counts in zip(found["block"], found["counts"]):
        slots[block.as_py()] = np.frombuffer(counts.as_buffer(), np.int64)
    slots = slots.reshape(-1)[:length]
    return slots[: exchanged * 2 * size].reshape(exchanged, 2, size), slots[exchanged * 2 * size :].reshape(size, size)


def likelihood(pairs: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    information = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return information(pairs) - information(pairs.sum(axis=0)) - information(pairs.sum(axis=1))


def exchange(classes: np.ndarray, beside: np.ndarray, pairs: np.ndarray, moving: np.ndarray) -> np.ndarray:
    """Move each of the ``moving`` words, most frequent first, to its best class.

    ``beside`` counts the classes before and after each word, ``pairs`` all pairs
    of neighbouring classes.  Classes 0 (text ends) and 1 (rare words) are fixed.
    """
    classes, pairs = classes.copy(), pairs.astype(float)
    information = lambda x: x * np.log(np.maximum(x, 1))
    for word in moving:
        left, right = beside[word].astype(float)
        own = classes[word]
        pairs[own] = np.maximum(pairs[own] - right, 0)
        pairs[:, own] = np.maximum(pairs[:, own] - left, 0)
        before, after = np.flatnonzero(left), np.flatnonzero(right)
        rows, columns = pairs[before], pairs[:, after]
        gain = (information(columns + right[after]) - information(columns)).sum(axis=1)
        gain += (information(rows + left[before, None]) - information(rows)).sum(axis=0)
        for totals, n in ((pairs.sum(axis=1), right.sum()), (pairs.sum(axis=0), left.sum())):
            gain -= information(totals + n) - information(totals)
        new = 2 + int(np.argmax(gain[2:]))
        classes[word] = new
        pairs[new] += right
        pairs[:, new] += left
    return classes


def _exchanged_classes(learning: DataFrame, words: int, exchanged: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all numbered words after the exchange, and the counts of pairs of classes.

    Words that move in one pass do not see each other's moves.  A pass that
    lowers the likelihood is therefore undone and tried again with fewer words.
    """
    # The last entry serves number -1.
    classes = np.ones(words + 1, np.int64)
    classes[0] = 0
    classes[1:exchanged] = 2 + np.arange(exchanged - 1) % (size - 2)
    random, share, best = np.random.default_rng(0), 0.5, None
    for turn in range(PASSES + 1):
        beside, pairs = neighbour_counts(learning, classes, size, exchanged)
        value = likelihood(pairs)
        if best is None or value >= best[0]:
            best = value, classes, pairs, beside
        else:
            share /= 2
        if turn < PASSES:
            moving = 1 + np.flatnonzero(random.random(exchanged - 1) < share)
            classes = exchange(best[1], best[3], best[2], moving)
    return best[1], best[2]


def _surroundings_at_hand(classes: np.ndarray, size: int, exchanged: int):
    """Numbered words that were not exchanged, each packed with the classes before and after it, and their counts."""

    def gathered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for ids in _pieces(part["ids"]):
                numbers, chain = _class_chain(ids, classes)
                at = np.flatnonzero(numbers >= exchanged)
                found.append((numbers[at].astype(np.int64) * size + chain[at - 1]) * size + chain[at + 1])
            packed, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"packed": packed, "n": n})

    return gathered


def _surroundings_of_tail(classes: np.ndarray, size: int):
    """Words that are not at hand, spelled out, with the classes before and after them."""

    def gathered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in itertools.chain.from_iterable(map(_pieces, parts)):
            numbers, chain = _class_chain(part["ids"], classes)
            at = np.flatnonzero(numbers < 0)
            yield pd.DataFrame({"word": [w for words in part["tail"] for w in words], "around": chain[at - 1] * size + chain[at + 1]})

    return gathered


def _assigned(surroundings: DataFrame, word: str, pairs: np.ndarray) -> DataFrame:
    """``word``, its count ``n`` and its ``class``, from counts ``n`` of the classes ``around`` it."""
    return (
        surroundings.groupBy(word)
        .agg(F.sum("n").alias("n"), F.collect_list(F.shiftleft("around", 32) + F.col("n")).alias("surroundings"))
        .select(word, "n", _best_class(pairs)("surroundings").alias("class"))
    )


def _best_class(pairs: np.ndarray):
    """Arrow UDF from a word's surroundings, packed with their counts, to the class that fits them best."""
    size = len(pairs)
    totals = pairs.sum(axis=1) + 0.5 * size
    # The share of each class after a given one, over the class's size; and of each class before a given one.
    after = np.log((pairs + 0.5) / totals)
    entered, left = after - np.log(totals), after.T
    entered, left = entered[:, 2:].copy(), left[:, 2:].copy()

    @F.arrow_udf("int")
    def best(surroundings: pa.Array) -> pa.Array:
        packed, places = surroundings.flatten().to_numpy(), surroundings.offsets.to_numpy()
        places = places - places[0]
        around, n = packed >> 32, packed & 0xFFFFFFFF
        before, behind = around // size, around % size
        counts = np.diff(np.append(0, np.cumsum(n))[places])
        out = np.ones(len(counts), np.int32)
        for i in np.flatnonzero(counts >= LEAST_COUNT):
            at = slice(places[i], places[i + 1])
            out[i] = 2 + np.argmax(n[at] @ (entered[before[at]] + left[behind[at]]))
        return pa.array(out)

    return best


def _known_part(classes: np.ndarray, n_of: np.ndarray, spare: np.ndarray):
    """Pandas UDF from a text's numbers to its classes, 16 bits each, and sums over the words at hand."""

    @F.pandas_udf("struct<chain: binary, known: long, rare: long, alone: double, within: double>")
    def part(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            ids = np.frombuffer(text, np.int32)
            own, known = classes[ids], ids[ids >= 0]
            own[ids < 0] = TAIL
            n, rare = n_of[known], own == 1
            within = np.log10(n + spare[own[ids >= 0]]).sum()
            out.append((own.astype("<u2").tobytes(), len(known), rare.sum(), np.log10(n + 0.5).sum(), within))
        return pd.DataFrame(out, columns=["chain", "known", "rare", "alone", "within"])

    return part


def _whole_chain(chains: Iterable[bytes], tail_classes: Iterable[np.ndarray]) -> np.ndarray:
    """Classes of all texts in a row between text ends, those of the tail put in."""
    end = b"\0\0"
    chain = np.frombuffer(end + b"".join(c + end for c in chains), "<u2").astype(np.int64)
    chain[chain == TAIL] = np.concatenate([np.zeros(0, np.int64), *tail_classes])
    return chain


def _final_pairs(size: int):
    """Counts of pairs of classes once every word has its own."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(size * size, np.int64)
        for part in itertools.chain.from_iterable(map(_pieces, parts)):
            chain = _whole_chain(part["chain"], part["tail_class"])
            pairs += np.bincount(chain[:-1] * size + chain[1:], minlength=len(pairs))
        slots = np.flatnonzero(pairs)
        yield pd.DataFrame({"slot": slots, "n": pairs[slots]})

    return counted


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Base and class-model log10 probabilities of every row's whole text.

    The model learns from the rows whose key is not in the held-out fold.
    ``base_score`` is that of single words with half a count added to each,
    ``score`` that of the class model; ``n_known`` counts tokens, the closing one
    included, that occur in the training part, ``n_rare`` those without a class of
    their own.  A null text is the closing token alone.  Every row gives one row.
    """
    held_out = fold(F.col(key), FOLDS) == HELD_OUT
    texts = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), text_bytes(text).alias("text"))
    counts = stored(
        texts.where(~F.col("held_out"))
        .select("text")
        .mapInArrow(_count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # At most AT_HAND words have so large a share.
    frequent = (
        counts.where((F.col("n") * AT_HAND >= total) & (F.col("word") != END)).orderBy(F.desc("n"), "word").toArrow()
    )
    ends = (counts.where(F.col("word") == END).first() or {"n": 0})["n"]
    vocabulary = pa.concat_arrays([pa.array([END]), *frequent["word"].chunks])
    n_of = np.concatenate([[ends], frequent["n"].to_numpy()])
    exchanged = int((n_of[1:] * EXCHANGED >= total).sum()) + 1
    size = class_count(distinct)

    # Storing the rows fixes their numbers.
    spelled = stored(
        texts.select("key", "held_out", _spelled(vocabulary)("text").alias("s")).select(
            "key", "held_out", "s.*", F.monotonically_increasing_id().alias("row")
        )
    )
    learning = spelled.where(~F.col("held_out"))
    classes, pairs = _exchanged_classes(learning.select("ids"), len(vocabulary), exchanged, size)

    # No word from here on has a large share of the tokens, so none makes a large group.
    around = F.col("packed") % size**2
    at_hand = _assigned(
        learning.select("ids")
        .mapInPandas(_surroundings_at_hand(classes, size, exchanged), "packed long, n long")
        .select(F.floor(F.col("packed") / size**2).cast("int").alias("id"), around.alias("around"), "n")
        .repartition("id")
        .groupBy("id", "around")
        .agg(F.sum("n").alias("n")),
        "id",
        pairs,
    ).select("id", "class").toArrow()
    classes[at_hand["id"].to_numpy()] = at_hand["class"].to_numpy()
    lexicon = stored(
        _assigned(
            learning.select("ids", "tail")
            .mapInPandas(_surroundings_of_tail(classes, size), "word binary, around long")
            .repartition("word")
            .groupBy("word", "around")
            .agg(F.count(F.lit(1)).alias("n")),
            "word",
            pairs,
        )
    )
    rare_words = lexicon.where("class = 1").count() + int((classes[1:-1] == 1).sum())
    # Half a count is left for each rare word and for unknown ones.
    spare = np.zeros(size)
    spare[1] = 0.5

    # Hashing spares sorting every word of the tail; the lexicon's words are distinct, so its parts are even.
    tail = (
        spelled.select("row", F.posexplode("tail").alias("at", "word"))
        .join(lexicon.hint("shuffle_hash"), "word", "left")
        .fillna({"n": 0, "class": 1})
        .repartition("row")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("at", "class", "n"))).alias("t"))
    )
    whole = stored(
        spelled.select("row", "key", "held_out", _known_part(classes, np.maximum(n_of, 1), spare)("ids").alias("s"))
        .join(tail, "row", "left")
        .select(
            "key",
            "held_out",
            "s.*",
            F.coalesce("t.class", F.array().cast("array<int>")).alias("tail_class"),
            F.coalesce("t.n", F.array().cast("array<bigint>")).alias("tail_n"),
        )
    )
    found = (
        whole.where(~F.col("held_out"))
        .select("chain", "tail_class")
        .mapInPandas(_final_pairs(size), "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    pairs = np.zeros(size**2, np.int64)
    pairs[found["slot"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(size, size)

    following = np.log10((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 0.5 * size))
    room = np.log10(np.maximum(pairs.sum(axis=0), 1) + spare * (rare_words + 1))
    base_room = float(np.log10(total + 0.5 * (distinct + 1)))
    end_alone = float(np.log10(ends + 0.5))
    end_within = float(np.log10(max(ends, 1)))

    @F.pandas_udf("struct<n_tokens: long, known: long, rare: long, alone: double, classed: double>")
    def scored(chains: pd.Series, tail_classes: pd.Series, tail_counts: pd.Series) -> pd.DataFrame:
        out = []
        for text, tail_class, n in zip(chains, tail_classes, tail_counts):
            chain = _whole_chain([text], [tail_class])
            classed = (following[chain[:-1], chain[1:]] - room[chain[1:]]).sum() + np.log10(n + spare[tail_class]).sum()
            out.append((len(chain) - 1, (n > 0).sum(), (tail_class == 1).sum(), np.log10(n + 0.5).sum(), classed))
        return pd.DataFrame(out, columns=["n_tokens", "known", "rare", "alone", "classed"])

    return whole.withColumn("e", scored("chain", "tail_class", "tail_n")).select(
        F.col("key").alias(key),
        "held_out",
        "e.n_tokens",
        (F.col("known") + F.col("e.known") + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("alone") + F.col("e.alone") + end_alone - F.col("e.n_tokens") * base_room).alias("base_score"),
        (F.col("within") + F.col("e.classed") + end_within).alias("score"),
        (F.col("rare") + F.col("e.rare")).alias("n_rare"),
    )
