"""Finding licence terms in documents with a suffix automaton of licence texts.

One automaton holds every run of words of all licence texts. A document is
streamed through it word by word, which gives at each word the longest run
ending there that some licence text has (the matching statistics). Long
matches that follow each other in a document and in one licence text are
chained. A chain that covers most of the text names that licence, even when
words were changed or left out.
"""

from __future__ import annotations

from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from larder.llm.batches import map_texts
from larder.sources import Tables

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Public licence notices and paragraphs: the label that one stands for, words that tell it from similar ones, its text.
NOTICES = [
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit", "", "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                "of the Software"),
    ("mit", "", "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited "
                "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall "
                "the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
                "contract, tort or otherwise, arising from, out of or in connection with the software or the use or other "
                "dealings in the software"),
    ("mit", "mit license", "Released under the MIT License"),
    ("apache-2", "", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                     "compliance with the License. You may obtain a copy of the License at"),
    ("apache-2", "", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
                     "See the License for the specific language governing permissions and limitations under the License"),
    ("apache-2", "apache license version 2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met"),
    ("bsd", "", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer"),
    ("bsd", "", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                "products derived from this software without specific prior written permission"),
    ("isc", "", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
              "of the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "", "This is free and unencumbered software released into the public domain"),
]

# The licences of the GNU family share their notice: label, name, version.
GNU = [("gpl-2", "GNU General Public License", "2"), ("gpl-3", "GNU General Public License", "3"),
       ("lgpl-2.1", "GNU Lesser General Public License", "2.1"), ("lgpl-3", "GNU Lesser General Public License", "3"),
       ("agpl-3", "GNU Affero General Public License", "3")]
for _label, _name, _version in GNU:
    NOTICES += [
        (_label, f"{_name}|version {_version} of", f"This program is free software; you can redistribute it and/or modify it under the "
         f"terms of the {_name} as published by the Free Software Foundation, either version {_version} of the License, or (at your "
         f"option) any later version"),
        (_label, f"{_name} version {_version}", f"licensed under the {_name}, version {_version}")]

# Creative Commons licences: label, name, short name.
CREATIVE_COMMONS = [
    ("cc-by", "Attribution", "BY"), ("cc-by-sa", "Attribution-ShareAlike", "BY-SA"), ("cc-by-nd", "Attribution-NoDerivatives", "BY-ND"),
    ("cc-by-nc", "Attribution-NonCommercial", "BY-NC"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND")]
for _label, _name, _short in CREATIVE_COMMONS:
    NOTICES += [(_label, f"{_name} 4 0", f"This work is licensed under a Creative Commons {_name} 4.0 International License"),
                (_label, f"CC {_short} 4 0", f"Licensed under CC {_short} 4.0")]

# Words of a match that counts, words between matches of one chain, and covered share that names a licence.
MIN_MATCH = 4
MAX_GAP = 8
MIN_COVERED = 0.8

# ASCII letters in lower case, digits and all bytes above ASCII; anything else separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words in a list of texts, with the places where it ends."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(texts):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._add(state, word)
                self.ends[state].append((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []

    def _new(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the longest run of ``state`` followed by ``word``, apart from longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


class LicenceScanner:
    def __init__(self):
        self.texts = [words_of(t.encode()) for t in [*PHRASES.values(), *(t for _, _, t in NOTICES)]]
        self.labels = [*PHRASES, *(label for label, _, _ in NOTICES)]
        self.needed = [[]] * len(PHRASES) + [[b" %b " % b" ".join(words_of(n.encode())) for n in needed.split("|") if n] for _, needed, _ in NOTICES]
        self.automaton = SuffixAutomaton(self.texts)
        self.known = {w for t in self.texts for w in t}
        self.places = [{} for _ in self.automaton.ends]
        for places, ends in zip(self.places, self.automaton.ends):
            for number, end in sorted(ends):
                places.setdefault(number, []).append(end)
        # For each state: phrases that end its longest run, with their number of words.
        self.phrases = [[(n, end) for n, end in ends if n < len(PHRASES) and end == len(self.texts[n]) and end <= longest]
                        for ends, longest in zip(self.automaton.ends, self.automaton.length)]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = sorted({*self.phrases[state], *self.phrases[self.automaton.link[state]]})

    def matches(self, words: list[bytes]) -> tuple[list, list]:
        """Phrases as (start, number), and longest matches of MIN_MATCH words or more as (end, length, state)."""
        edges, links, lengths, known = self.automaton.next, self.automaton.link, self.automaton.length, self.known
        phrases, found, state, length = [], [], 0, 0
        for at, word in zip(count(), words):
            if word in known:
                if word not in edges[state]:
                    if length >= MIN_MATCH:
                        found.append((at, length, state))
                    while state and word not in edges[state]:
                        state = links[state]
                        length = lengths[state]
                if word in edges[state]:
                    state = edges[state][word]
                    length += 1
                    for number, size in self.phrases[state]:
                        if size <= length:
                            phrases.append((at + 1 - size, number))
            elif state:
                if length >= MIN_MATCH:
                    found.append((at, length, state))
                state = length = 0
        if length >= MIN_MATCH:
            found.append((len(words), length, state))
        return phrases, found

    def chains(self, found: list) -> list[tuple[int, int, int, int]]:
        """Chains as (text number, first word, end, covered words of the licence text)."""
        done, open_ = [], {}
        for end, length, state in found:
            for number, places in self.places[state].items():
                first, last, covered, text_last = open_.get(number, (0, -MAX_GAP, 0, 0))
                onward = [p for p in places if p > text_last]
                if covered and onward and end - length - last <= MAX_GAP:
                    open_[number] = (first, end, covered + min(length, end - last, onward[0] - text_last), onward[0])
                else:
                    if covered:
                        done.append((number, first, last, covered))
                    open_[number] = (end - length, end, length, places[0])
        return done + [(number, *last[:3]) for number, last in open_.items()]

    def tells_apart(self, number: int, words: list[bytes]) -> bool:
        """True if the words that the licence needs stand in ``words``."""
        return not self.needed[number] or all(map(b" %b ".__mod__(b" ".join(words)).__contains__, self.needed[number]))

    def scan(self, text: bytes | None) -> tuple:
        words = words_of(text)
        phrases, found = self.matches(words)
        spans, score = set(), 1.0 if phrases else 0.0
        for number, first, end, covered in self.chains(found):
            share = covered / len(self.texts[number])
            score = max(score, share)
            if share >= MIN_COVERED and self.tells_apart(number, words[max(0, first - MAX_GAP):end + MAX_GAP]):
                spans.add((self.labels[number], first, end - 1, share))
        starts = [at for at, _ in phrases]
        base = {self.labels[n] for _, n in phrases}
        return (len(words), len(phrases), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {s[0] for s in spans})), score,
                [dict(zip(("label", "first", "last", "covered"), s)) for s in sorted(spans)])


@cache
def _scanner() -> LicenceScanner:
    return LicenceScanner()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases, labels and covered spans of every row's whole text.

    n_base counts the places of PHRASES; first_word and last_word are their
    first and last start. labels adds licences whose notice is covered well
    enough; spans names them with their words and the covered share; score is
    the best share. A null text is empty: no words, no labels, score 0.
    """
    return map_texts(docs, ["doc_id"], lambda texts: list(zip(*map(_scanner().scan, texts))),
                     "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                     "score double, spans array<struct<label: string, first: long, last: long, covered: double>>")


def licences_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Licence terms in all documents."""
    return scan_licences(Tables(spark, base)["documents"])
