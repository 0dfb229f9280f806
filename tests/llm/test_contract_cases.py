"""Sites' layouts, growing shard counts and malformed texts; all pages and texts are made up for these tests."""

from __future__ import annotations

import collections
import time

import pytest
from pyspark.sql import functions as F

from chainbook.llm import exact_duplicates, sharding
from chainbook.llm.html_text import main_text

PARAGRAPHS = [f"Paragraph {i} tells, at some length, what happened; it goes on for a while, and then it ends." for i in range(6)]
ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n".join(["Title", *PARAGRAPHS])
NOTICE = "We and our partners store data on your device, such as cookies; you can accept, refuse, or choose. " * 2
COMMENTS = "".join(f"<div><p>I think, dear author, that point {i} is wrong; let me explain why, at length, below.</p></div>" for i in range(30))


@pytest.mark.parametrize(
    "page",
    [
        f"<body><article>{ARTICLE}</article><div class='gdpr'><p>{NOTICE}</p></div></body>",
        f"<body><div id='story'>{ARTICLE}</div><div id='responses'>{COMMENTS}</div></body>",
        f"<body><article>{ARTICLE}<section class='comments-area'>{COMMENTS}</section></article></body>",
        f"<body><div class='post has-comments'>{ARTICLE}</div><ol class='commentlist'><li><article>{COMMENTS}</article></li></ol></body>",
        f"<body><form action='/'><div>{ARTICLE}</div><select><option>a</select></form></body>",
        f"<body><div><h1>The Daily Site</h1></div><article>{ARTICLE}</article></body>",
    ],
    ids=["notice", "responses", "comments inside", "comment list", "form around all", "site name"],
)
def test_page_keeps_the_article_alone(page):
    assert main_text(page) == TEXT


def test_headline_outside_an_untitled_article_stays():
    page = f"<body><div class='top'><h1>Title</h1></div><article>{ARTICLE.replace('<h1>Title</h1>', '')}</article></body>"
    assert main_text(page) == TEXT


def test_deeply_nested_page_takes_seconds():
    began = time.process_time()
    assert main_text("<div>x" * 50_000)
    assert time.process_time() - began < 10


def test_shards_grow_one_by_one(spark):
    keys = spark.range(4000).toDF("doc_id")
    counts = range(16, 41)
    rows = keys.select(*[sharding.place(F.col("doc_id"), sharding.shard_tree(n)).alias(f"s{n}") for n in counts]).collect()
    for n in counts[:-1]:
        assert all(r[f"s{n + 1}"] in (r[f"s{n}"], n) for r in rows)
        assert any(r[f"s{n + 1}"] == n for r in rows)


def test_next_shard_is_the_one_that_one_more_gives(documents):
    docs = documents([f"text {i}" for i in range(500)])
    grown = {r["doc_id"]: r["grown_shard"] for r in sharding.shard_rows(docs, 20).collect()}
    assert grown == {r["doc_id"]: r["shard"] for r in sharding.shard_rows(docs, 21).collect()}


def test_malformed_texts_keep_their_rows(documents):
    docs = documents(["plain"] * 6).withColumn(
        "text", F.expr("CASE WHEN doc_id < 2 THEN CAST(X'41FF42' AS STRING) WHEN doc_id = 2 THEN CAST(X'41FE42' AS STRING) ELSE text END")
    )
    rows = exact_duplicates.duplicate_report(docs).collect()
    assert collections.Counter(r["keep_id"] for r in rows) == {1: 2, 2: 1, 5: 3}
