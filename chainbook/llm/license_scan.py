"""Licence texts found in documents by a generalised suffix automaton.

The automaton holds every run of words of all licence templates.  A document
is streamed through it word by word; at each word it knows the longest run
ending there that occurs in some template, the document's matching statistics.
Long matches are chained in template order into spans.

Templates are of two kinds.  A notice is the sentence by which a work states its
licence; it counts once a chain covers most of it.  The whole licence texts in
the folder ``licenses`` count wherever a passage of some length stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.text import text_bytes, words

# Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices by which a work states its licence, and their labels.
NOTICES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "mit-notice": "Released under the MIT License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
}

# Shortest match, in words, that takes part in a chain, and the share a template needs for its label.
LEAST_MATCH = 3
LEAST_COVER = 0.8

# The same for passages of whole licence texts: words of a match, words that a passage needs in all,
# and words by which matches of one passage may lie apart.
PASSAGE_MATCH = 8
LEAST_PASSAGE = 30
WIDEST_GAP = 40


def license_texts() -> dict[str, str]:
    """Whole public licence texts by label."""
    files = resources.files("chainbook.llm").joinpath("licenses").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name)}


class SuffixAutomaton:
    """Every run of words of a set of templates, with where it ends in each of them.

    ``steps[s]`` maps a word to the next state, ``link[s]`` is the state of the
    longest suffix that occurs in other places too, ``length[s]`` the longest
    run of the state.  ``ends[s]`` lists (template, end) pairs, ends counted in
    words, of the places where the state's runs end, for runs of at least ``least`` words.
    """

    def __init__(self, templates: list[list[bytes]], least: int = 1):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, template in enumerate(templates):
            state = 0
            for at, word in enumerate(template, 1):
                state = self._extend(state, word)
                self.ends[state].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= least:
                self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The target of ``word`` from ``state``, cut down to runs that ``state`` itself reaches."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        state, current = last, self._new(self.length[last] + 1, {}, 0)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = current
            state = self.link[state]
        if state >= 0:
            self.link[current] = self._split(state, word)
        return current

    def matches(self, text: list[bytes]):
        """``(end, length, state)`` of the longest match at each word that has one."""
        start, state, length = self.steps[0], 0, 0
        for at, word in enumerate(text, 1):
            if not state and word not in start:
                continue
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.steps[state].get(word)
            if following is None:
                continue
            state, length = following, length + 1
            yield at, length, state


def longest(matches: Iterable[tuple[int, int, int]], least: int) -> Iterator[tuple[int, int, int]]:
    """Matches of at least ``least`` words that the next word does not prolong."""
    last = (0, 0, 0)
    for match in matches:
        if last[1] >= least and (match[0] != last[0] + 1 or match[1] <= last[1]):
            yield last
        last = match
    if last[1] >= least:
        yield last


class PassageFinder:
    """Passages of whole licence texts, each given to the text that explains most of it."""

    def __init__(self, texts: dict[str, str]):
        self.labels = list(texts)
        self.automaton = SuffixAutomaton([words(t.encode()) for t in texts.values()], PASSAGE_MATCH)

    def find(self, text: list[bytes]) -> list[tuple[int, int, str, float]]:
        """``(first, end, label, cover)`` of the passages in a text's words; no two overlap."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        finished: list[tuple[int, int, int, int]] = []
        for end, length, state in longest(self.automaton.matches(text), PASSAGE_MATCH):
            for template, at in self.automaton.ends[state]:
                covered, first = length, end - length
                # Chains that this match may prolong, in the text and in the template.
                open_chains = [c for c in chains.get(template, ()) if end - length - c[0] <= WIDEST_GAP]
                for last_end, last_at, before, start in open_chains:
                    fresh = min(length, end - last_end, at - last_at)
                    if fresh > 0 and at - length - last_at <= WIDEST_GAP and before + fresh > covered:
                        covered, first = before + fresh, start
                chains[template] = [*open_chains, (end, at, covered, first)]
                if covered >= LEAST_PASSAGE:
                    finished.append((-covered, first, end, template))
        # The longest first; whatever overlaps it is a part of it or a likeness in another text.
        found: list[tuple[int, int, str, float]] = []
        for covered, first, end, template in sorted(finished):
            if all(end <= a or b <= first for a, b, _, _ in found):
                found.append((first, end, self.labels[template], min(1.0, -covered / (end - first))))
        return sorted(found)


class LicenseScanner:
    """Finds phrases, notices and passages of whole licence texts in a document's words."""

    def __init__(
        self, phrases: dict[str, str], notices: dict[str, str], texts: dict[str, str], least_match: int, least_cover: float
    ):
        self.passages = PassageFinder(texts)
        self.phrases = [(words(p.encode()), label) for p, label in phrases.items()]
        self.notices = [(words(n.encode()), label) for label, n in notices.items()]
        self.least_match, self.least_cover = least_match, least_cover
        self.automaton = SuffixAutomaton([w for w, _ in self.phrases + self.notices])
        # Whole phrases that the longest run of each state ends with.
        link, length = self.automaton.link, self.automaton.length
        self.ending: list[list[int]] = [[] for _ in link]
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            own = [n for n, end in self.automaton.ends[state] if n < len(phrases) and end == len(self.phrases[n][0])]
            whole = [n for n in own if length[link[state]] < len(self.phrases[n][0]) <= length[state]]
            self.ending[state] = self.ending[link[state]] + whole

    def places(self, text: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Where phrases start, with their labels, and the maximal matches ``(end, length, state)``."""
        found = []

        def noted():
            for at, length, state in self.automaton.matches(text):
                for number in self.ending[state]:
                    phrase, label = self.phrases[number]
                    if len(phrase) <= length:
                        found.append((at - len(phrase), label))
                yield at, length, state

        return found, list(longest(noted(), self.least_match))

    def covers(self, runs: list[tuple[int, int, int]]) -> dict[str, tuple[float, int, int]]:
        """For each notice the best chain's share of its words, and the span it covers."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[str, tuple[float, int, int]] = {}
        for end, length, state in runs:
            for number, at in self.automaton.ends[state]:
                notice = number - len(self.phrases)
                if notice < 0:
                    continue
                template, label = self.notices[notice]
                words_covered, start = length, end - length
                # A chain continues where text and template both go on, within a template's length.
                earlier = [c for c in chains.get(notice, ()) if end - c[0] <= 2 * len(template)]
                for last_end, last_at, covered, first in earlier:
                    fresh = min(length, end - last_end, at - last_at)
                    if fresh > 0 and covered + fresh > words_covered:
                        words_covered, start = covered + fresh, first
                chains[notice] = [*earlier, (end, at, words_covered, start)]
                share = min(1.0, words_covered / len(template))
                if share > best.get(label, (0.0,))[0]:
                    best[label] = (share, start, end)
        return best

    def scan(self, text: bytes) -> dict:
        found_words = words(text)
        found, runs = self.places(found_words)
        spans = [(a, b, x, share) for x, (share, a, b) in self.covers(runs).items()]
        score = max((share for *_, share in spans), default=0.0)
        spans = [s for s in spans if s[3] >= self.least_cover] + self.passages.find(found_words)
        labels = {label for _, label in found}
        return {
            "n_words": len(found_words),
            "n_base": len(found),
            "first_word": min((at for at, _ in found), default=None),
            "last_word": max((at for at, _ in found), default=None),
            "base_labels": ",".join(sorted(labels)),
            "labels": ",".join(sorted(labels | {label for _, _, label, _ in spans})),
            "score": max([score, *(share for *_, share in spans)]),
            "spans": [{"label": x, "first": a, "last": b - 1, "cover": share} for a, b, x, share in sorted(spans)],
        }


FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first: long, last: long, cover: double>>"
)


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    license_files: dict[str, str] | None = None,
    least_match: int = LEAST_MATCH,
    least_cover: float = LEAST_COVER,
) -> DataFrame:
    """Licence phrases, notices and passages of licence texts in every row's whole text.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and ``last_word``
    are their smallest and largest start, null where there is none.  ``score`` is
    the best share of a notice that the text covers, or of a passage that a licence
    text covers.  ``spans`` holds the notices covered by at least ``least_cover`` and
    every passage of ``license_files``, the library's own if none are given.  A null
    text has no words.
    """
    texts = license_texts() if license_files is None else license_files
    scanner = LicenseScanner(phrases, notices, texts, least_match, least_cover)

    @F.pandas_udf(FOUND)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner.scan(x) for x in texts], columns=[c.split()[0] for c in FOUND.split(", ")[:8]])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(key), scanned(text_bytes(text)).alias("_found")).select(key, "_found.*")
