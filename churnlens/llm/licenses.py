"""License wording in texts, found with license templates.

A template is the wording of a license or notice with two kinds of markup, as
public license lists use them: ``<<beginOptional>> ... <<endOptional>>`` holds
words that may be left out, ``<<var;words=0-20>>`` stands for any 0 to 20 words,
such as a holder's name. A template is compiled into an automaton over words.
It accepts a passage whose other words are all there, in order and unaltered;
case, punctuation and line breaks don't matter.

An automaton starts only where the words before a template's first markup
stand, and only in texts that hold all of its fixed wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import word_line

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=\d+-\d+)>>")


@dataclass(frozen=True)
class Template:
    """Wording (``markup``) that shows the license ``label``; ``name`` tells templates of one license apart."""

    label: str
    name: str
    markup: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""
_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """ <<beginOptional>>3.<<endOptional>> Neither the name of <<var;words=1-20>> nor the names of
<<var;words=1-4>> may be used to endorse or promote products derived from this software without specific prior written
permission."""
_GNU = """
is free software<<var;words=0-1>> you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version"""
_GNU_NOTE = "licensed under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>> GNU {} General Public License<<var;words=0-2>> version {}"

# Short mentions of a license.
PHRASES = (
    Template("mit", "phrase", "under the mit license"),
    Template("apache-2", "phrase", "apache license version 2"),
    Template("cc-by-nc", "phrase", "cc by nc"),
)
# Wording of widespread licenses and of the notices that refer to them.
TEMPLATES = (
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD + " THIS SOFTWARE IS PROVIDED BY"),
    Template("bsd-3-clause", "text", _BSD + _BSD_NAMES),
    Template("apache-2", "notice", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at"""),
    Template("gpl-2", "notice", _GNU.format("", 2)),
    Template("gpl-3", "notice", _GNU.format("", 3)),
    Template("lgpl-3", "notice", _GNU.format("Lesser", 3)),
    Template("agpl-3", "notice", _GNU.format("Affero", 3)),
    Template("gpl-2", "mention", _GNU_NOTE.format("", 2)),
    Template("gpl-3", "mention", _GNU_NOTE.format("", 3)),
    Template("lgpl-3", "mention", _GNU_NOTE.format("Lesser", 3)),
    Template("agpl-3", "mention", _GNU_NOTE.format("Affero", 3)),
    Template("cc-by-4", "mention", "licensed under a Creative Commons Attribution 4.0<<beginOptional>> International<<endOptional>> License"),
    Template("cc-by-sa-4", "mention", "licensed under a Creative Commons Attribution-ShareAlike 4.0<<beginOptional>> International<<endOptional>> License"),
)
_PLACE = "struct<label: string, name: string, first: long, words: long>"


class Automaton:
    """A template as a nondeterministic automaton over words."""

    def __init__(self, template: Template):
        self.label, self.name = template.label, template.name
        parts = [p if i % 2 else word_line(p.encode()) for i, p in enumerate(_MARKUP.split(template.markup))]
        if parts[0] == b" " or parts[-1] == b" ":
            raise ValueError(f"template {template.label} {template.name} must begin and end with fixed words")
        self.opening = parts[0]
        self._words: list[dict[bytes, list[int]]] = [{}]
        self._any: list[list[int]] = [[]]
        self._skips: list[list[int]] = [[]]
        self.fixed: list[bytes] = []
        self._build(parts)
        self.last = len(self._words) - 1
        closed = [self._closure(state) for state in range(self.last + 1)]
        self._words = [{word: {c for t in targets for c in closed[t]} for word, targets in step.items()} for step in self._words]
        self._any = [{c for t in targets for c in closed[t]} for targets in self._any]
        self._start = closed[0]

    def _state(self) -> int:
        for steps in (self._words, self._any, self._skips):
            steps.append(type(steps[0])())
        return len(self._words) - 1

    def _build(self, parts: list) -> None:
        at, opened = 0, []
        for part in parts:
            if isinstance(part, bytes):
                if part != b" " and not opened:
                    self.fixed.append(part)
                for word in part.split():
                    self._words[at].setdefault(word, []).append(self._state())
                    at = len(self._words) - 1
            elif part == "beginOptional":
                opened.append(at)
            elif part == "endOptional":
                end = self._state()
                self._skips[at].append(end)
                self._skips[opened.pop()].append(end)
                at = end
            else:
                least, most = map(int, part.rpartition("=")[2].split("-"))
                gap = [at] + [self._state() for _ in range(most)]
                end = self._state()
                for number, state in enumerate(gap):
                    if number < most:
                        self._any[state].append(gap[number + 1])
                    if number >= least:
                        self._skips[state].append(end)
                at = end

    def _closure(self, state: int) -> set[int]:
        found, left = {state}, [state]
        while left:
            new = set(self._skips[left.pop()]) - found
            found |= new
            left.extend(new)
        return found

    def end(self, line: bytes, at: int) -> int:
        """Where the shortest accepted passage that begins at the space ``at`` of a word line ends; -1 if none does."""
        states = self._start
        while states and self.last not in states:
            after = line.find(b" ", at + 1)
            if after < 0:
                return -1
            word = line[at + 1 : after]
            states = {t for s in states for t in self._any[s] | self._words[s].get(word, set())}
            at = after
        return at if states else -1

    def places(self, line: bytes) -> Iterator[tuple[int, int]]:
        """(start, end) of every accepted passage of a word line, overlapping ones included."""
        if all(words in line for words in self.fixed):
            start = line.find(self.opening)
            while start >= 0:
                end = self.end(line, start)
                if end >= 0:
                    yield start, end
                start = line.find(self.opening, start + 1)


def license_places(line: bytes, automata: Sequence[Automaton]) -> tuple[list[dict], int]:
    """All accepted passages of a word line, counted in words from 0, and how many words lie in any of them."""
    found = sorted((start, end, a.label, a.name) for a in automata for start, end in a.places(line))
    places, covered, at, first, reached = [], 0, 0, 0, 0
    for start, end, label, name in found:
        first += line.count(b" ", at, start)
        at = start
        words = line.count(b" ", start, end)
        places.append({"label": label, "name": name, "first": first, "words": words})
        covered += max(0, first + words - max(first, reached))
        reached = max(reached, first + words)
    return places, covered


def find_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_words, places, covered).

    ``places`` lists every passage that a template accepts, with its label, the
    template's name, its first word counted from 0 and its number of words;
    ``covered`` counts the words that lie in any of them. Null and empty texts
    have no words and no places. Rows without an id and repeated rows come out
    as they are; other columns are ignored.
    """
    automata = [Automaton(t) for t in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, covered = [], [], []
            for text in batch.column(1):
                line = word_line(text.as_py())
                found = license_places(line, automata)
                counts.append(line.count(b" ") - 1)
                places.append(found[0])
                covered.append(found[1])
            kind = pa.list_(pa.struct([("label", pa.string()), ("name", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, kind), pa.array(covered, pa.int64())],
                                             names=["id", "n_words", "places", "covered"])

    rows = docs.select(docs[id_col].alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, places array<{_PLACE}>, covered long").withColumnRenamed("id", id_col)
