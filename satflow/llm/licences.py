"""Licence notices found by matching statistics over a suffix automaton.

Notices are quoted whole, shortened or with a name put in, so a list of exact
strings misses many.  The word sequences of all known notices form one
generalised suffix automaton.  A text streams through it once; at each word the
automaton knows the longest run of words, ending there, that occurs in any
notice.  Long runs are then chained: runs that follow each other in the text
and in the same notice cover it together, and the covered share is the score.
Licences share most of their words, so the few that tell them apart must agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.sources.tables import table_path

#: Phrases that name a licence family by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Public notices by licence; the label is what stands before a colon.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0:header": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied."),
    "mit": "Released under the MIT License",
    "mit:grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"),
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl:header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"),
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by:deed": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

#: Shortest run that counts, most words between chained runs, least covered share.
LEAST_RUN, MOST_GAP, LEAST_COVER = 3, 8, 0.75

#: Words that name a licence: a notice is not found without those it has.
NAMES = frozenset({b"apache", b"attribution", b"cc", b"general", b"mit"})
# Words that tell the licences of one family apart, and version numbers of one or two parts.
_VARIANT = re.compile(
    rb"(?<!\S)(?:nc|nd|sa|noncommercial|noderivatives|sharealike|affero|lesser|library|\d{1,2}(?: \d{1,2})?)(?!\S)")
# What a label adds to that of its family.
_VARIANT_LABEL = re.compile(r"(?:-(?:nc|nd|sa))*-\d[\d.]*$")

# A-Z become a-z; every other ASCII character outside 0-9 and a-z becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

REPORT = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double, "
          "spans array<struct<label:string,first_word:bigint,last_word:bigint,score:double>>")


def licence_words(text: str | None) -> list[bytes]:
    """Lower-cased words of digits, letters a-z and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def variant(words: list[bytes]) -> set[bytes]:
    """The words and versions that tell licences of one family apart; version 2 is 2.0."""
    return {w.removesuffix(b" 0") for w in _VARIANT.findall(b" ".join(words))}


class NoticeAutomaton:
    """Every run of words of several notices, as states with links to shorter runs."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = list(notices)
        self.sizes, self.required, self.variants = [], [], []
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for k, notice in enumerate(notices.values()):
            last, words = 0, licence_words(notice)
            self.sizes.append(len(words))
            self.required.append(NAMES.intersection(words))
            self.variants.append(variant(words))
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((k, at + 1))
        # A run also ends wherever a longer run that it closes ends.
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []
        self.words = frozenset(w for moves in self.next for w in moves)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        """The state for the run of ``source`` plus ``word``, cut off ``target`` if that is longer."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """End, length and places in notices of each longest matching run."""
        state = size = 0
        before = -1
        for at in [i for i, w in enumerate(words) if w in self.words]:
            if at != before + 1 and size:
                if size >= LEAST_RUN:
                    yield before + 1, size, self.ends[state]
                state = size = 0
            word = words[at]
            if word not in self.next[state] and size >= LEAST_RUN:
                yield at, size, self.ends[state]
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            before = at
        if size >= LEAST_RUN:
            yield before + 1, size, self.ends[state]

    def _label(self, notice: int, words: list[bytes], begin: int, end: int) -> str | None:
        """The notice's label, that of its family for another version or variant, or none for another name."""
        found = words[begin:end]
        if not self.required[notice].issubset(found):
            return None
        if found[-1].isdigit() and not found[-2].isdigit():
            # The version may go on after the last word that the notice has.
            found = words[begin:end + 1]
        label = self.names[notice].partition(":")[0]
        return label if variant(found) == self.variants[notice] else _VARIANT_LABEL.sub("", label)

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word, and covered share of each chain that covers enough."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for end, size, places in self.runs(words):
            for notice, stop in dict.fromkeys(places):
                start, begin, covered = end - size, end - size, size
                open_ = [c for c in chains.get(notice, []) if c[0] >= end - size - MOST_GAP]
                for text_end, notice_end, first, sum_ in open_:
                    # Where two runs overlap, only the new words count.
                    new = min(size, end - text_end, stop - notice_end)
                    if new > 0 and stop - size - notice_end <= MOST_GAP and sum_ + new > covered:
                        begin, covered = first, sum_ + new
                chains[notice] = [*open_, (end, stop, begin, covered)]
                if covered > best.get((notice, begin), (0, 0))[0]:
                    best[notice, begin] = (covered, end)
        out = {}
        for (notice, begin), (covered, end) in best.items():
            share = covered / self.sizes[notice]
            label = self._label(notice, words, begin, end) if share >= LEAST_COVER else None
            if label and share > out.get((label, begin), (0, 0.0))[1]:
                out[label, begin] = (end - 1, share)
        return [(label, begin, end, share) for (label, begin), (end, share) in sorted(out.items())]


def _phrase_places(words: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    lead = {p[0] for p in phrases}
    return [(i, label) for i in (i for i, w in enumerate(words) if w in lead)
            for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]


def scan_licences(docs: DataFrame, notices: Mapping[str, str], phrases: Mapping[str, str]) -> DataFrame:
    """One row per document: ``doc_id`` and what its whole text says about licences.

    ``docs`` needs ``doc_id`` and ``text``.  ``n_base`` counts all places where
    the words of a phrase stand in a row, ``first_word`` and ``last_word`` are
    the smallest and largest start (null without any), ``base_labels`` names the
    phrases found.  ``spans`` lists covered notices, ``labels`` adds theirs, and
    ``score`` is the best covered share.  A notice of another version or variant
    than the known ones has the label of its family.  Null and empty texts have no words and
    score zero; repeated rows are scanned alike.
    """
    automaton = NoticeAutomaton(notices)
    keys = {tuple(licence_words(p)): label for p, label in phrases.items()}

    def scan(text: str | None) -> tuple:
        words = licence_words(text)
        places = _phrase_places(words, keys)
        spans = automaton.spans(words)
        base = {label for _, label in places}
        starts = [i for i, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | {s[0] for s in spans})),
                min(1.0, max((s[3] for s in spans), default=0.0)),
                [dict(zip(("label", "first_word", "last_word", "score"), s)) for s in spans])

    names = [c.split(" ")[0] for c in REPORT.split(", ")]

    def scan_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(t) for t in batch["text"]], columns=names)
            for c in ("first_word", "last_word"):
                found[c] = found[c].astype("Int64")
            yield found.assign(doc_id=batch["doc_id"])

    # As text, since numbers beside a null would reach pandas as floats, which blur large ids.
    kind = docs.schema["doc_id"].dataType
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan_all, f"{REPORT}, doc_id string")
            .select(F.col("doc_id").cast(kind), *names))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels, places and score of every document."""
    return scan_licences(spark.read.parquet(table_path(tables_dir, "documents")), NOTICES, PHRASES)
