"""Licence notices in documents.

Templates and documents are winnowed: of the hashes of all word triples, the smallest in each window
of three is kept, so any shared run of five words shares a kept hash. An inverted index of the
templates' hashes picks a template and a place; a banded alignment around that place then tells how
much of the template is there and where it begins and ends.

Short templates have too few triples for that. They are looked up by single words: if a notice may lack
``k`` of a template's words, it has at least one of any ``k + 1`` of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices as they stand in files and on pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}
# Words that tell a short notice from the like notice of another licence; it is not found without them.
NAMING_WORDS = {"Apache-2.0": "apache 2", "MIT": "mit", "GPL": "gnu", "CC-BY-NC-4.0": "cc by nc 4"}
SHINGLE_WORDS = 3
WINDOW = 3
# Templates with fewer words are looked up by single words.
SHORT_WORDS = 16
# Share of a template's words that must be matched, and how far words may shift against it.
LEAST_COVERAGE = 0.8
BAND = 8
_WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")


def winnow(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word triples that are smallest in some window of three."""
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    each = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = len(each) - SHINGLE_WORDS + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = (hashes + each[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    if n <= WINDOW:
        keep = hashes == hashes.min()
    else:
        least = np.minimum.reduce([hashes[i:n - WINDOW + 1 + i] for i in range(WINDOW)])
        keep = np.zeros(n, bool)
        for i in range(WINDOW):
            keep[i:n - WINDOW + 1 + i] |= hashes[i:n - WINDOW + 1 + i] == least
    places = np.flatnonzero(keep)
    return places, hashes[places]


@dataclass(frozen=True)
class Alignment:
    matched: int
    start: int  # first and last matched word of the document
    end: int


def align(template: list[bytes], words: list[bytes], offset: int, begin: int, stop: int, band: int = BAND) -> Alignment | None:
    """Best local alignment of a template with ``words[begin:stop]``, at most ``band`` words off ``offset``.

    A match scores 1, a changed, missing or extra word -1; a score never falls below 0, so the
    alignment begins and ends with matches. ``offset`` is the place of the template's first word.
    """
    best, empty = (0, 0, 0, 0), (0, 0, 0, 0)  # score, matched, start, end
    above: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(begin, i + offset - band), min(stop, i + offset + band + 1)):
            score, matched, start, _ = above.get(j - 1, empty)
            if words[j] == word:
                cell = (score + 1, matched + 1, start if matched else j, j)
            else:
                cell = max((above.get(j - 1, empty), above.get(j, empty), row.get(j - 1, empty)), key=lambda c: c[0])
                cell = (cell[0] - 1, *cell[1:]) if cell[0] > 1 else empty
            row[j] = cell
            if (cell[0], cell[1]) > (best[0], best[1]):
                best = cell
        above = row
    return Alignment(best[1], best[2], best[3]) if best[1] else None


class NoticeIndex:
    """Inverted index of winnowed template hashes, and of single words for short templates."""

    def __init__(self, templates: Mapping[str, str], least_coverage: float = LEAST_COVERAGE,
                 naming_words: Mapping[str, str] = NAMING_WORDS):
        self.names = sorted(templates)
        self.words = [_WORDS.findall(templates[n].lower().encode()) for n in self.names]
        empty = [n for n, w in zip(self.names, self.words) if not w]
        if empty:
            raise ValueError(f"templates without words: {empty}")
        self.naming = [set(_WORDS.findall(naming_words.get(n, "").lower().encode())) for n in self.names]
        self.least = [ceil(least_coverage * len(w)) for w in self.words]
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.keys: dict[bytes, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            if len(words) < SHORT_WORDS:
                # Long words are rarer, so fewer places need a closer look.
                for place in sorted(range(len(words)), key=lambda i: -len(words[i]))[:len(words) - self.least[t] + 1]:
                    self.keys.setdefault(words[place], []).append((t, place))
                continue
            for place, h in zip(*(x.tolist() for x in winnow(words))):
                self.places.setdefault(h, []).append((t, place))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def around(self, t: int, words: list[bytes], offset: int, begin: int, stop: int) -> list[Alignment]:
        """All places of template ``t`` near ``offset`` in ``words[begin:stop]``, in order and without overlaps."""
        best = align(self.words[t], words, offset, begin, stop)
        if not best or best.matched < self.least[t]:
            return []
        return [*self.around(t, words, offset, begin, best.start), best, *self.around(t, words, offset, best.end + 1, stop)]

    def scan(self, text: bytes) -> list[tuple[str, float, int, int, int]]:
        """``(name, coverage, matched words, start, end)`` of each notice, in characters of the whole text."""
        raw = text.lower()
        words = _WORDS.findall(raw)
        offsets = {(t, i - place) for i, word in enumerate(words) if word in self.keys for t, place in self.keys[word]}
        if len(self.hashes):
            places, hashes = winnow(words)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            offsets |= {(t, int(places[i]) - place) for i in np.flatnonzero(self.hashes[at] == hashes) for t, place in self.places[int(hashes[i])]}
        spans = None
        found, last, searched = [], {}, {}
        for t, offset in sorted(offsets):
            near = set(words[max(0, offset - BAND):max(0, offset + len(self.words[t]) + BAND)])
            if sum(word in near for word in self.words[t]) < self.least[t]:
                continue
            # Hits of one notice lie within the band of the first and need one alignment.
            if t in last and offset - last[t] <= BAND // 2:
                continue
            last[t] = offset
            for result in self.around(t, words, offset, searched.get(t, 0), len(words)):
                searched[t] = result.end + 1
                if self.naming[t].issubset(words[result.start:result.end + 1]):
                    spans = spans or [m.span() for m in _WORDS.finditer(raw)]
                    start, end = (len(text[:b].decode("utf-8", "replace")) for b in (spans[result.start][0], spans[result.end][1]))
                    found.append((self.names[t], result.matched / len(self.words[t]), result.matched, start, end))
        return found


def find_notices(docs: DataFrame, templates: Mapping[str, str] | None = None, least_coverage: float = LEAST_COVERAGE,
                 naming_words: Mapping[str, str] | None = None) -> DataFrame:
    """One row per licence notice found in ``docs(doc_id, text)``.

    ``licence`` names the template, ``coverage`` the share of its words that were matched in order,
    ``matched_words`` their number; ``start`` and ``end`` bound the notice in characters. Every place
    is reported, also of a notice that repeats. Null and empty texts have none. Templates have
    at least one word and are few enough to be sent to every task. ``naming_words`` gives, by template,
    words that a notice must have; the built-in templates bring their own.
    """
    chosen = dict(NOTICES if templates is None else templates)
    naming = dict(naming_words or (NAMING_WORDS if templates is None else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(chosen, least_coverage, naming)
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    if text.is_valid for found in index.scan(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "licence", "coverage", "matched_words", "start", "end"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, licence string, coverage double, matched_words bigint, start bigint, end bigint"))
