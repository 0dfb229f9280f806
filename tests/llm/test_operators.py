"""Text operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from chainbook.llm import (
    class_model,
    exact_duplicates,
    html_text,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    subwords,
    toxicity,
)

ODD = [None, "", " \t\n", "a", "A b", "a  b\n\na  b", "É字 \U0001F600 x\x85y", "word " * 3000, "same text", "same text", "Same Text"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


def repeated_words(words: list[str]) -> int:
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)})


def test_quality_counts_match_plain_python(documents):
    texts = [*ODD, "one two three four five six one two three four five", "x\ny\nx\n \n \nx", "### $5 ok", prose(1, 200)]
    for row in quality_rules.judge(documents(texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated_words(words)
        assert row["base_failed"] == (len(words) < 10 or 100 * repeated_words(words) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_rules_part_prose_from_shouting(documents):
    clean = [prose(i, 80).capitalize() + "." for i in range(60)]
    loud = [" ".join(w.upper() + "!!" for w in prose(100 + i, 40).split()) for i in range(6)]
    kept = {r["text"] for r in quality_rules.keep_good(documents(clean + loud)).collect()}
    assert kept == set(clean)


def test_a_rule_that_marks_bad_texts_only_decides_alone(spark):
    pick = random.Random(2)
    rules = len(quality_rules.RULES)
    good = [[2, *(pick.choices([0, 1, 2], [1, 4, 95])[0] for _ in range(rules - 1))] for _ in range(2700)]
    bad = [[0, *(pick.choices([0, 1, 2], [3, 1, 6])[0] for _ in range(rules - 1))] for _ in range(300)]
    ballots = spark.createDataFrame([(v,) for v in good + bad], "votes array<int>")
    model = quality_rules.fit_rules(ballots)
    assert model["rules"][0][0][0] > 0.8
    alone = spark.createDataFrame([([0] + [2] * (rules - 1),), ([2] * rules,)], "votes array<int>")
    marked, clean = (r[0] for r in alone.select(quality_rules.posterior(alone["votes"], model)).collect())
    assert marked < 0.5 < clean


def test_license_phrases_are_found_wherever_they_stand(documents):
    texts = [*ODD, "The MIT License, the mit license; Apache\nLicense. CC-BY", "gnu general gnu general public license", "mit x license"]
    for row in license_scan.scan_licenses(documents(texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or ""))
        found = [
            (i, label)
            for phrase, label in license_scan.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row["n_words"] == len(words) and row["n_base"] == len(found)
        assert row["first_word"] == min((i for i, _ in found), default=None)
        assert row["last_word"] == max((i for i, _ in found), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))


def test_licence_notice_with_a_changed_word_is_still_covered(documents):
    notice = license_scan.NOTICES["mit-text"].replace("sublicense", "relicense")
    row = license_scan.scan_licenses(documents([f"intro words. {notice} and more"])).first()
    assert "mit-text" in row["labels"] and 0.9 < row["score"] < 1


def test_a_third_of_a_licence_text_is_told_from_all_others(documents):
    texts = license_scan.license_texts()
    thirds = {}
    for label, text in texts.items():
        body = text.split()
        thirds[label] = body[len(body) // 3 : 2 * len(body) // 3]
    rows = license_scan.scan_licenses(documents([f"{prose(1, 90)} {' '.join(t)} {prose(2, 90)}" for t in thirds.values()])).collect()
    for row in rows:
        label = list(thirds)[row["doc_id"]]
        passages = [s for s in row["spans"] if s["last"] - s["first"] >= license_scan.LEAST_PASSAGE]
        assert {s["label"] for s in passages} == {label}
        length = len(license_scan.words(" ".join(thirds[label]).encode()))
        assert passages[0]["first"] == 90 and passages[-1]["last"] == 89 + length


def test_every_passage_is_reported_with_its_place(documents):
    body = license_scan.license_texts()["gpl-3.0"].split()
    changed = body[1000:1100] + ["other", "words"] + body[1102:1200]
    row = license_scan.scan_licenses(documents([" ".join([*changed, *prose(3, 300).split(), *body[3000:3060]])])).first()
    assert [s["label"] for s in row["spans"]] == ["gpl-3.0"] * 2 and row["spans"][0]["cover"] < 1 == row["spans"][1]["cover"]
    assert license_scan.scan_licenses(documents([" ".join(body[1000:1020])])).first()["spans"] == []


def test_matches_are_the_longest_that_a_template_holds():
    pick = random.Random(7)
    templates = [[pick.choice([b"a", b"b", b"c"]) for _ in range(30)] for _ in range(3)]
    text = [pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(200)]
    places = lambda run: {(n, i + len(run)) for n, t in enumerate(templates) for i in range(30) if t[i : i + len(run)] == run}
    automaton = license_scan.SuffixAutomaton(templates)
    found = {at: (length, automaton.ends[state]) for at, length, state in automaton.matches(text)}
    for end in range(1, len(text) + 1):
        length = max(k for k in range(end + 1) if not k or places(text[end - k : end]))
        assert found.get(end, (0, None))[0] == length
        assert not length or found[end][1] == places(text[end - length : end])


def test_class_model_base_scores_and_held_out_gain(documents):
    # Two made-up languages: a text keeps to one of them, which classes can learn.
    pick = random.Random(3)
    speech = [["ka", "ko", "ku", "ke", "ki"], ["pa", "po", "pu", "pe", "pi"]]
    texts = [*ODD, *(" ".join(pick.choices(speech[i % 2], k=60)) for i in range(150))]
    rows = class_model.score_texts(documents(texts)).collect()
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = collections.Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total = sum(counts.values())
    room = total + 0.5 * (len(counts) + 1)
    for row in rows:
        words = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[row["doc_id"]], len(words), total)
        assert row["n_known"] == sum(w in counts for w in words)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 0.5) / room) for w in words), rel_tol=1e-9)
    judged = [r for r in rows if r["held_out"] and r["doc_id"] >= len(ODD)]
    assert sum(r["score"] for r in judged) > sum(r["base_score"] for r in judged) + 5 * len(judged)


def test_words_are_counted_and_numbered_for_a_whole_batch_at_once(spark):
    # Made-up texts: white space of all kinds, also at both ends, and bytes that are no valid text.
    texts = [b"", b" \t", b" Ka\x0bko\x0c ", b"ka \xff\xfe\x85 K\x1co\r\nka", "\u00c9 \u00c9\u5b57 KA".encode()] * 80
    vocabulary = [b"", b"ka", "\u00c9".encode()]
    spelled = class_model._spelled(pa.array(vocabulary)).func

    def work(size: int):
        batch, events = pa.record_batch({"text": pa.array(texts[:size])}), []
        sys.setprofile(lambda frame, event, argument: events.append(1) if event in ("call", "c_call") else None)
        try:
            return list(class_model._count_words(iter([batch]))), spelled(batch["text"]), events
        finally:
            sys.setprofile(None)

    counted, found, events = work(400)
    words = [text.lower().split() for text in texts]
    counts = collections.Counter()
    for part in counted:
        counts.update(dict(zip(*(column.to_pylist() for column in part.columns))))
    assert counts == collections.Counter(w for text in words for w in [*text, b""])
    for text, row in zip(words, found.to_pylist(), strict=True):
        assert np.frombuffer(row["ids"], np.int32).tolist() == [vocabulary.index(w) if w in vocabulary else -1 for w in text]
        assert row["tail"] == [w for w in text if w not in vocabulary]
    # More texts make longer arrays, not more steps in Python.
    assert len(events) < len(work(200)[2]) + 20


def test_words_join_the_class_that_fits_their_neighbours_best(spark):
    pick = np.random.default_rng(4)
    size, pairs = 7, pick.integers(0, 50, (7, 7))
    words = [[(*pick.integers(0, size, 2).tolist(), int(pick.integers(1, 5))) for _ in range(pick.integers(1, 6))] for _ in range(40)]
    packed = spark.createDataFrame([(i, [(a * size + b << 32) + n for a, b, n in w]) for i, w in enumerate(words)], "i int, w array<long>")
    best = class_model._best_class(pairs)
    totals = [sum(row) + 0.5 * size for row in pairs.tolist()]
    follow = lambda a, b: math.log((pairs[a][b] + 0.5) / totals[a])
    for i, found in packed.select("i", best("w")).collect():
        fits = {c: sum(n * (follow(a, c) - math.log(totals[c]) + follow(c, b)) for a, b, n in words[i]) for c in range(2, size)}
        rare = sum(n for _, _, n in words[i]) < class_model.LEAST_COUNT
        assert found == 1 if rare else math.isclose(fits[found], max(fits.values()), rel_tol=1e-9)


def test_neighbour_counts_reach_the_driver_without_a_row_for_each(spark):
    pick = np.random.default_rng(6)
    size, exchanged = 60, 1500
    classes = np.append(pick.integers(2, size, exchanged + 500), 1)
    classes[0] = 0
    texts = [pick.integers(-1, exchanged + 500, 2000) for _ in range(60)]
    texts = [np.where(t == 0, 1, t) for t in texts]
    beside, pairs = np.zeros((exchanged, 2, size), int), np.zeros((size, size), int)
    for text in texts:
        chain = classes[[0, *text, 0]]
        np.add.at(pairs, (chain[:-1], chain[1:]), 1)
        moved = (text > 0) & (text < exchanged)
        np.add.at(beside, (text[moved], 0, chain[:-2][moved]), 1)
        np.add.at(beside, (text[moved], 1, chain[2:][moved]), 1)
    learning = spark.createDataFrame([(t.tolist(),) for t in texts], "ids array<int>").repartition(3)
    tracemalloc.start()
    found = class_model.neighbour_counts(learning, classes, size, exchanged)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[0] == beside).all() and (found[1] == pairs).all()
    assert peak < 4 * (beside.nbytes + pairs.nbytes)


def test_exchange_finds_the_words_that_stand_alike(documents):
    # Made-up speech in which a word of one kind always follows one of the other.
    pick = random.Random(8)
    kinds = [[k + v for v in "aeiou"] for k in "kp"]
    texts = [" ".join(pick.choice(kinds[i % 2]) for i in range(80)) for _ in range(60)]
    rows = class_model.score_texts(documents(texts)).where("held_out").collect()
    # Each word is one of five, not of ten.
    assert sum(r["score"] for r in rows) / sum(r["n_tokens"] for r in rows) > math.log10(1 / 7)


def test_class_model_on_an_empty_table_and_without_training_texts(documents):
    assert class_model.score_texts(documents([])).collect() == []
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = class_model.score_texts(documents([(held, "never seen")])).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isfinite(row["score"])


def test_factorization_machine_learns_a_pair_that_no_single_term_gives_away():
    pick = random.Random(5)
    texts, toxic = [], []
    for _ in range(600):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        texts.append(toxicity.term_buckets(f"{'rude ' * insult}{'them ' * group}{prose(pick.random(), 5)}".encode()))
        toxic.append(insult and group)
    machine = toxicity.fit(texts, np.array(toxic))
    score = lambda text: machine.score(toxicity.term_buckets(text.encode()))
    assert score("rude them") > 0.9 and max(score("rude"), score("them"), score("")) < 0.2


def test_rare_insult_counts_only_beside_a_common_group_name():
    pick = random.Random(6)
    texts, toxic = [], []
    for _ in range(6000):
        insult, group = pick.random() < 0.02, pick.random() < 0.2
        texts.append(toxicity.term_buckets(f"{'rude ' * insult}{'them ' * group}{prose(pick.random(), 8)}".encode()))
        toxic.append(insult and group)
    machine = toxicity.fit(texts, np.array(toxic))
    score = lambda text: machine.score(toxicity.term_buckets(text.encode()))
    assert score("rude them") > 0.3 > max(score("rude"), score("them"), score(""))
    # The score is the plain sum over all terms and all their pairs.
    for text in texts[:50]:
        at = [i for i in machine.places[text] if i >= 0]
        pairs = sum(float(machine.factors[a] @ machine.factors[b]) for k, a in enumerate(at) for b in at[:k])
        raw = machine.bias + sum(machine.weights[a] for a in at) + pairs
        assert math.isclose(machine.score(text), 1 / (1 + math.exp(-raw)), rel_tol=1e-9)


def test_toxicity_fit_needs_little_memory_for_each_term_of_a_text(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 3)
    draw = np.random.default_rng(1)
    toxic = np.arange(2000) % 2
    texts = [np.flatnonzero(draw.random(600) < np.where(np.arange(600) % 2 == label, 0.7, 0.3)) for label in toxic]
    tracemalloc.start()
    machine = toxicity.fit(texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (machine.places >= 0).sum() == 600
    assert peak < 100 * sum(map(len, texts))


def test_toxicity_on_odd_rows_and_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = toxicity.score_toxicity(documents([*ODD, (None, "x")]), labels).collect()
    assert len(rows) == len(ODD) + 1 and all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_is_learnt_from_labelled_rows(spark, documents):
    # Made-up texts; "rude" marks the toxic ones.
    texts = [*ODD, *(prose(i, 12) + " rude" * (i % 5 == 0) for i in range(400))]
    bad = [int("rude" in (t or "")) for t in texts]
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(bad)], "doc_id long, quality int, toxic int")
    rows = toxicity.score_toxicity(documents(texts), labels).collect()
    assert {r["doc_id"]: r["predicted"] for r in rows} == dict(enumerate(bad))


def test_shards_are_gapless_and_growth_moves_rows_into_the_new_shard_only(spark, documents):
    docs = documents([(i % 900, t) for i, t in enumerate([*ODD, *(str(i) for i in range(3000))])])
    rows = sharding.shard_rows(docs.union(docs.limit(3)), 16).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert any(r["grown_shard"] == 16 for r in rows)


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_force(prints: dict) -> dict:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("pair_limit", [10_000, 2])
def test_near_duplicate_groups_match_all_pairs(documents, pair_limit):
    base = prose(9, 400).split()
    texts = [t or "" for t in ODD]
    for i in range(25):
        words = list(base)
        words[random.Random(i).randrange(400)] = "changed"
        texts.append(" ".join(words))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = groups_by_force(prints)
    assert len(set(expected.values())) < len(set(prints.values()))
    rows = near_duplicates.near_duplicate_groups(documents(texts), pair_limit=pair_limit).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }
    kept = near_duplicates.drop_near_duplicates(documents(texts), pair_limit=pair_limit).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(expected.values()))


def test_exact_duplicates(documents):
    texts = ODD * 3
    rows = exact_duplicates.duplicate_report(documents(texts)).collect()
    normal = [(t or "").encode().lower() for t in texts]
    last = {t: i for i, t in enumerate(normal)}
    assert len(rows) == len(texts)
    for r in rows:
        text = normal[r["doc_id"]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (last[text], normal.count(text), r["doc_id"] == last[text])
        assert r["text_sha256"] == hashlib.sha256(text).hexdigest()
    assert exact_duplicates.drop_duplicates(documents([(None, "x"), (None, "X"), (3, "x")])).first()["doc_id"] == 3


def test_trie_tells_apart_texts_that_share_beginnings():
    root, keys = exact_duplicates.Node(), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcabc", b"ab"]
    nodes = [exact_duplicates.terminal(root, key) for key in keys]
    assert [id(exact_duplicates.terminal(root, key)) for key in keys] == list(map(id, nodes))
    assert len(set(map(id, nodes))) == len(set(keys))


def test_segmentations_are_distinct_and_decode_to_the_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = subwords.vocabulary(path)
    rows = subwords.sample_segmentations(documents(ODD), path, 3).collect()
    drawn = collections.defaultdict(list)
    for r in rows:
        drawn[r["doc_id"]].append(tuple(r["ids"]))
        assert words.decode(r["ids"]) == (ODD[r["doc_id"]] or "") and 0 < r["inclusion"] <= 1
    assert set(drawn) == set(range(len(ODD))) and all(len(set(d)) == len(d) for d in drawn.values())
    # Draws follow the probabilities that listing every segmentation gives.
    found = subwords.segmentations(["cat"] * 4000, np.arange(4000) * 7919, words, 1)
    share = collections.Counter(tuple(f[0]["ids"].tolist()) for f in found)
    chance = {tuple(f[0]["ids"].tolist()): math.exp(f[0]["log_prob"]) for f in found}
    assert sum(chance.values()) > 0.99 and all(abs(share[s] / 4000 - p) < 0.04 for s, p in chance.items())


def test_segmentations_are_drawn_for_a_whole_batch_at_once():
    words = subwords.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [prose(i % 20, 5 + i % 7) for i in range(400)] + ["", "a", "  "]
    seeds = np.arange(len(texts)) * 7919

    def calls(size: int) -> int:
        events = []
        sys.setprofile(lambda frame, event, argument: events.append(1) if event in ("call", "c_call") else None)
        try:
            subwords.segmentations(texts[:size], seeds[:size], words, 2)
        finally:
            sys.setprofile(None)
        return len(events)

    # More texts make longer arrays, not more steps in Python for each of them.
    assert calls(400) - calls(200) < 200 * 30
    # What is drawn for a text does not depend on the texts beside it, also once there are no more segmentations.
    together = subwords.segmentations(texts, seeds, words, 4)
    for i in (0, 7, 399, 400, 401, 402):
        alone = subwords.segmentations([texts[i]], seeds[i : i + 1], words, 4)[0]
        assert [list(d["ids"]) for d in alone] == [list(d["ids"]) for d in together[i]]


def test_second_segmentations_follow_the_probabilities_of_those_left():
    words = subwords.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    drawn = subwords.segmentations(["cat"] * 4000, np.arange(4000) * 7919, words, 2)
    pairs = collections.Counter(tuple(tuple(d["ids"].tolist()) for d in found) for found in drawn)
    chance = {tuple(d["ids"].tolist()): math.exp(d["log_prob"]) for found in drawn for d in found}
    for (first, second), times in pairs.items():
        expected = chance[first] * chance[second] / (1 - chance[first])
        assert first != second and abs(times / 4000 - expected) < 0.04


def test_main_text_leaves_out_what_stands_beside_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a> <a>More</a></nav>
        <div class="ad">Buy, buy!</div><article><h1>Head &amp; line</h1><p>First  para,<br>goes <b>on</b>.<p>Second one, longer.
        <script>var t = "</p>";</script></article><div id="comments"><p>Nice post, thanks.</p></div><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst para, goes on.\nSecond one, longer."
    assert html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_main_text_keeps_short_blocks_of_the_article():
    long = "<p>" + "Some words, and more of them. " * 14 + "</p>"
    page = f"""<body class="has-sidebar"><ul><li>Home</li><li>News</li></ul><div class="with-sidebar"><article class="share">
        <header><h1>Title</h1></header><div>{long}{long}<ul><li>First item</li></ul><table><tr><td>Cell</table></div>
        <div class="share">Tell a friend</div></article></div><div class="comments">{long * 9}</div></body>"""
    lines = html_text.main_text(page).split("\n")
    assert [line for line in lines if len(line) < 40] == ["Title", "First item", "Cell"] and len(lines) == 5
    assert html_text.main_text(f'<div class="sidebar-left">{long}<ul><li>Item</li></ul></div>').endswith("\nItem")


def test_packing_is_gapless_complete_and_close_to_the_bound(documents):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, *(prose(i, random.Random(i).randint(1, 90)) for i in range(150))]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(documents(texts), os.path.join(folder, "byte_bpe_50k.json"), 100, 2)
    rows = packing.pack(pieces, 100, per_partition=40).collect()
    by_text, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_text[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, r in enumerate(sorted(by_text[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at) and (n == 0 or r["length"] == 100)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 100
    needed = packing.bins_needed(np.array([r["length"] for r in rows]), 100)
    assert needed <= len(by_sequence) <= 1.02 * needed + 1


def test_ids_are_those_of_the_whole_text(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "a <|endoftext|> b", "a<|endoftext|>", " " * 1_000_000, "\n" * 1_000_000, "it's  12\n  x \x1c!\x1c? \u3000 y\xa0z \r\n"]
    rows = packing.token_pieces(documents(texts), path, 2_000_000, 2).collect()
    for r in rows:
        ids = np.array([*plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    assert len(rows) == len(texts)


def test_new_words_of_known_parts_need_no_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), packing.TextEncoder(path)
    pick = random.Random(12)
    signs = ["a", "Zq", "é", "ß", "Ɂ", "ı", "×", "ª", "7", "²", "'s", "'", "_", "-", "!?", " ", "  ", "\n", "\t", "\r\n", "\xad", "\xa0", "日本", "<|endoftext|>"]
    texts = ["".join(pick.choices(signs, k=pick.randint(1, 25))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids
    encoder.encode(" cat, dog.")
    encoder.known.model = encoder.known.tokenizer = None
    assert np.frombuffer(encoder.encode(" cat. dog,"), np.uint32).tolist() == plain.encode(" cat. dog,").ids


def test_packing_ends_where_gaps_cannot_be_avoided(spark):
    # Neither 400 nor 310 nor their sums fill a sequence of 1,024.
    rows = packing.pack(spark.range(800).selectExpr("id", "400 - 90 * (id % 2) AS length"), 1024, per_partition=200).collect()
    assert sorted(r["id"] for r in rows) == list(range(800))
    filled = collections.Counter()
    for r in rows:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024 and len(filled) <= 1.02 * (400 / 2 + 400 / 3)


def test_lower_bound_counts_items_that_cannot_share():
    assert packing.bins_needed(np.array([60] * 5), 100) == 5
    assert packing.bins_needed(np.array([34] * 6), 100) == 3
    assert packing.bins_needed(np.array([], int), 100) == 0
