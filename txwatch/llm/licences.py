"""Licence scans with a suffix automaton.

The words of all licence templates form one generalised suffix automaton.  A
text streams through it word by word; at each word the automaton knows the
longest stretch that ends there and occurs in some template (the matching
statistics).  Long stretches of the same template, close to each other, chain
into a span; a template counts as found when enough of it is covered.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read
from txwatch.llm.words import words

#: Names of licences, found wherever they stand.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Notices and the opening paragraphs of common licences.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
        " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for"
        " the specific language governing permissions and limitations under the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
)
#: Shortest stretch that counts towards a template, in words; shorter templates must match as a whole.
LEAST_STRETCH = 5
#: Most words between two stretches of one span.
GAP = 8
#: Share of a template that must be covered.
COVERED = 0.7


class SuffixAutomaton:
    """All stretches of words that occur in the given sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: list[set[int]] = [set()]
        for owner, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self._extend(state, word)
                at = state
                while at > 0 and owner not in self.owners[at]:
                    self.owners[at].add(owner)
                    at = self.link[at]

    def _state(self, following: dict[int, int], length: int, link: int, owners: set[int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.owners.append(owners)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state of the stretch ending in ``at`` followed by ``word``,
        apart from longer stretches that have shared a state with it."""
        target = self.next[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.length[at] + 1, self.link[target], set(self.owners[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, self.length[last] + 1, 0, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest known stretch after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        return (self.next[state][word], matched + 1) if word in self.next[state] else (0, 0)


class LicenceScanner:
    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        texts = [*templates, *phrases]
        split = [words(t) for _, t in texts]
        self.ids = {w: i for i, w in enumerate(sorted({w for s in split for w in s}))}
        sequences = [[self.ids[w] for w in s] for s in split]
        self.labels = [label for label, _ in texts]
        self.sizes = [len(s) for s in sequences]
        self.templates = len(templates)
        self.automaton = SuffixAutomaton(sequences)
        # Phrases by the state their words lead to; a longer match at a state contains those further up its links.
        ends: dict[int, list[int]] = {}
        for owner in range(self.templates, len(texts)):
            state = matched = 0
            for word in sequences[owner]:
                state, matched = self.automaton.step(state, matched, word)
            ends.setdefault(state, []).append(owner)
        self.phrases_at: list[list[int]] = []
        for state in range(len(self.automaton.next)):
            found, at = [], state
            while at > 0:
                found += ends.get(at, [])
                at = self.automaton.link[at]
            self.phrases_at.append(found)
        # Places of a template's stretches are read off by its word pairs.
        self.pairs = np.zeros((len(self.ids) + 1, len(self.ids) + 1), bool)
        for s in sequences:
            self.pairs[s[:-1], s[1:]] = True
        self.sequences = sequences

    def scan(self, text: str | None) -> dict:
        """Phrases as (label, first word, end) and template spans as
        (label, first word, end, covered share), ends exclusive."""
        found = words(text)
        ids = np.fromiter(map(self.ids.get, found, repeat(-1)), np.int32, len(found))
        # Only pairs of words that some template has can belong to a stretch of two or more.
        linked = np.flatnonzero(self.pairs[ids[:-1], ids[1:]]) if len(ids) > 1 else np.empty(0, int)
        phrases, stretches = [], []
        state = matched = 0
        expected = -1
        for at in linked.tolist():
            if at != expected:
                state, matched = self.automaton.step(0, 0, int(ids[at]))
            expected = at + 1
            state, matched = self.automaton.step(state, matched, int(ids[expected]))
            for owner in self.phrases_at[state]:
                if matched >= self.sizes[owner]:
                    phrases.append((self.labels[owner], expected + 1 - self.sizes[owner], expected + 1))
            start, owners = expected + 1 - matched, self.automaton.owners[state]
            if stretches and stretches[-1][0] == start:
                # The stretch has grown; the shorter one stays for templates that go on differently.
                _, end, shorter = stretches.pop()
                if not shorter <= owners:
                    stretches.append((start, end, shorter - owners))
            stretches.append((start, expected + 1, owners))
        return {"n_words": len(found), "phrases": phrases, "spans": self._chain(stretches)}

    def _chain(self, stretches: list[tuple[int, int, set[int]]]) -> list[tuple[str, int, int, float]]:
        open_spans: dict[int, list[int]] = {}
        spans = []

        def close(owner: int) -> None:
            start, end, covered = open_spans.pop(owner)
            spans.append((self.labels[owner], start, end, min(1.0, covered / self.sizes[owner])))

        for start, end, owners in stretches:
            for owner in owners:
                if owner >= self.templates or end - start < min(LEAST_STRETCH, self.sizes[owner]):
                    continue
                if owner in open_spans and start - open_spans[owner][1] > GAP:
                    close(owner)
                span = open_spans.setdefault(owner, [start, start, 0])
                span[2] += end - max(start, span[1])
                span[1] = end
                if span[2] >= self.sizes[owner]:
                    close(owner)
        for owner in list(open_spans):
            close(owner)
        return sorted(s for s in spans if s[3] > 0)


@lru_cache(maxsize=1)
def scanner() -> LicenceScanner:
    return LicenceScanner()


SCAN_TYPE = (
    "n_words long, phrases array<struct<label:string,start:int,end:int>>,"
    " spans array<struct<label:string,start:int,end:int,covered:double>>"
)


def scan_licences(docs: DataFrame, text: str = "text", licences: str = "licences") -> DataFrame:
    """Add ``licences``: n_words, phrases (licence names) and spans (parts of
    licence templates with the share of the template they cover), in words
    counted from 0 with exclusive ends.

    A null or empty text has no words.  Repeated notices give a span each.  A
    column already called ``licences`` is replaced.
    """

    @F.pandas_udf(SCAN_TYPE)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        tool = scanner()
        return pd.DataFrame([tool.scan(t) for t in texts], columns=["n_words", "phrases", "spans"])

    return docs.withColumn(licences, scanned(F.col(text)))


def licence_summary(docs: DataFrame) -> DataFrame:
    """Per document its licence names and labels; score is the largest share
    of a template that the document covers."""
    found = scan_licences(docs.select("doc_id", "text")).select("doc_id", "licences.*")
    named = F.transform("phrases", lambda p: p["label"])
    covered = F.transform(F.filter("spans", lambda s: s["covered"] >= COVERED), lambda s: s["label"])
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    written = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        written(named).alias("base_labels"),
        written(F.concat(named, covered)).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licence_summary(read(spark, data_dir, "documents"))
