"""Exact duplicates by compressed radix tries over whole texts.

Texts are dealt out by length and content hash.  Each such bucket is a trie of
its own: full byte strings are inserted, and the terminal node of a text holds
the row that owns it.  Map tasks first merge the copies within each batch, so
a text that fills a third of the corpus crosses the network once per batch
instead of once per copy.  Reducers read their buckets in sorted order and keep
only the open bucket in memory; Spark's external sort spills the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainbook.llm.text import text_bytes


class Node:
    """Trie node: the bytes on the edge that leads to it, its children and its owner."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes = b""):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def terminal(root: Node, key: bytes) -> Node:
    """The node at which ``key`` ends, inserted if it is new."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            child = node.children[key[at]] = Node(key[at:])
            return child
        if not key.startswith(child.label, at):
            same = _shared(child.label, key[at:])
            upper = Node(child.label[:same])
            child.label = child.label[same:]
            upper.children[child.label[0]] = child
            node.children[key[at]] = child = upper
        node, at = child, at + len(child.label)
    return node


def _merge(batch: pa.RecordBatch, text: str, key: str, largest: bool) -> tuple[list[int], list[int], list[tuple]]:
    """Owner rows of a batch, how many rows each stands for, and their buckets."""
    tries: dict[tuple, Node] = {}
    owners: dict[int, tuple[Node, tuple]] = {}
    row = batch.column("row")
    bodies = row.field(text).cast(pa.large_binary()).to_pylist()
    ids = row.field(key).to_pylist()
    columns = zip(bodies, ids, batch.column("text_sha256").to_pylist(), batch.column("copies").to_pylist())
    for i, (body, row_id, digest, copies) in enumerate(columns):
        body = (body or b"").lower()
        bucket = (len(body), digest or hashlib.sha256(body).hexdigest())
        leaf = terminal(tries.setdefault(bucket, Node()), body)
        leaf.copies += copies
        held = None if leaf.owner is None else ids[leaf.owner]
        if leaf.owner is None or row_id is not None and (held is None or (row_id > held if largest else row_id < held)):
            leaf.owner = i
        owners[id(leaf)] = (leaf, bucket)
    found = list(owners.values())
    return [leaf.owner for leaf, _ in found], [leaf.copies for leaf, _ in found], [bucket for _, bucket in found]


def _taken(batch: pa.RecordBatch, rows: list[int], copies: list[int], buckets: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            batch.column("row").take(pa.array(rows, pa.int64())),
            pa.array([length for length, _ in buckets], pa.int64()),
            pa.array([digest for _, digest in buckets], pa.string()),
            pa.array(copies, pa.int64()),
        ],
        names=["row", "n_bytes", "text_sha256", "copies"],
    )


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """One row of ``docs`` per distinct text, whole, in the struct column ``row``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest (or smallest) ``key`` owns a text; a null key loses
    to any other, and among equal keys any one row stays.  ``n_bytes``,
    ``text_sha256`` (of the lower-cased text) and ``copies`` come with it.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    largest = keep == "largest"
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.lit(None).cast("long").alias("n_bytes"),
        F.lit(None).cast("string").alias("text_sha256"),
        F.lit(1).cast("long").alias("copies"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])

    def within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _taken(batch, *_merge(batch, text, key, largest))

    def within_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket = None
        for batch in batches:
            if open_bucket is not None:
                batch = pa.Table.from_batches([open_bucket, batch]).combine_chunks().to_batches()[0]
            rows, copies, buckets = _merge(batch, text, key, largest)
            closed = [i for i, bucket in enumerate(buckets) if bucket != buckets[-1]]
            still = [i for i, bucket in enumerate(buckets) if bucket == buckets[-1]]
            pick = lambda of, at: [of[i] for i in at]
            open_bucket = _taken(batch, pick(rows, still), pick(copies, still), pick(buckets, still))
            if closed:
                yield _taken(batch, pick(rows, closed), pick(copies, closed), pick(buckets, closed))
        if open_bucket is not None:
            yield open_bucket

    return (
        rows.mapInArrow(within_batches, schema)
        .repartition("n_bytes", "text_sha256")
        .sortWithinPartitions("n_bytes", "text_sha256")
        .mapInArrow(within_buckets, schema)
    )


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``text_sha256`` of every row, from the same bytes as the owners' digests.

    Spark's string functions would replace malformed bytes, so the text is taken as it is stored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(body.lower()).hexdigest() for body in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=["key", "text_sha256"])

    given = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    return given.mapInArrow(digest, f"key {given.schema['key'].dataType.simpleString()}, text_sha256 string")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """``docs`` with one row left of every distinct text, columns as they were."""
    return distinct_texts(docs, key, text, keep).select("row.*")


def duplicate_report(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """For every row of ``docs`` the row that stays for its text.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Rows that repeat both key and text all count as kept, since the result
    cannot tell them apart.
    """
    owners = distinct_texts(docs, key, text, keep).select(
        "text_sha256", F.col(f"row.{key}").alias("keep_id"), F.col("copies").alias("group_size")
    )
    digests = _digests(docs, key, text)
    return digests.join(owners, "text_sha256").select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
