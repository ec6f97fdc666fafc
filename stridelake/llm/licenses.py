"""License notices in documents, found by patience alignment.

A template is laid against the text by words that are unique in both. The longest run of
such anchors in the same order holds, and the gaps between them are aligned in the same
way. The share of the template's words that find their place is the coverage. The words
that tell licenses apart, such as name and version, must all find theirs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.common import id_and_text, read_corpus, text_slices

COVERED = 0.8
#: Words that a notice may be longer than its template, as a share of the template.
SLACK = 0.25
#: Templates of more words are whole licenses: their title names them, and many words must agree on a place.
LONG = 400
TITLE_WORDS = 20

_GNU = ("This {kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
        "later version.")
#: Names by which a sentence or a tag refers to a license.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
} | {f"{short}-{version}": [f"GNU {name}, version {version.removesuffix('.0')}", f"GNU {name} v{version}",
                            f"GNU {short} v{version}", f"{short} {version}", f"{short}v{version.removesuffix('.0')}"]
     for short, name, versions in [("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
                                   ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
                                   ("LGPL", "Library General Public License", ["2.0"]),
                                   ("AGPL", "Affero General Public License", ["3.0"])]
     for version in versions
} | {f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {name} {version}"]
     for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                         ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
     for version in ["1.0", "2.0", "2.5", "3.0", "4.0"]}

#: The notices by which works usually state their license.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "GPL-1.0": [_GNU.format(kind="program", name="General Public License", version="1")],
    "GPL-2.0": [_GNU.format(kind="program", name="General Public License", version="2")],
    "LGPL-2.0": [_GNU.format(kind="library", name="Library General Public License", version="2")],
    "LGPL-2.1": [_GNU.format(kind="library", name="Lesser General Public License", version="2.1")],
    "LGPL-3.0": [_GNU.format(kind="library", name="Lesser General Public License", version="3")],
    "AGPL-3.0": [_GNU.format(kind="program", name="Affero General Public License", version="3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"],
}
for _id, _names in NAMES.items():
    NOTICES[_id] = [*NOTICES.get(_id, []), *[f"Licensed under {the}{n}." for n in _names for the in ("the ", "")],
                    *([] if _id == "BSD" else [f"SPDX-License-Identifier: {_id}"])]

_WORD = re.compile(r"[vV]?\d+(?:\.\d+)+|\w+")
_LETTERS = re.compile(r"\w+")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
#: Words that tell a license from its kin; they must stand together in the text as well.
_TELLING = re.compile(
    r"\b(?:gnu (?:(?:lesser |library |affero )?general public|free documentation) license|[al]?gpl(?:v\d+)?|cc0|"
    r"(?:cc|creative commons) (?:by|attribution)(?: (?:nc|nd|sa|noncommercial|noderivatives|sharealike))* \d[\d.]*|"
    r"creative commons zero|apache|mit|isc|zlib|unlicense|(?:simplified |new |[23] clause )?bsd(?: [23] clause| license)?|"
    r"(?:mozilla|eclipse) public license|mpl|epl|boost software license|bsl|artistic license|gfdl|"
    r"neither the name|above copyright notice and this permission notice)\b")


def _plain(word: str) -> str:
    """In lower case, and versions without "v" and closing zeros: v2.0 is 2."""
    version = _VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


def full_texts() -> dict[str, list[str]]:
    """The whole texts of common licenses, by license."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return {f.stem: [f.read_text(encoding="utf-8")] for f in files}


def patience_alignment(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of equal words, rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = _longest_rise([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in its second part, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [y]
        ends[pile:pile + 1] = [i]
    rise, i = [], ends[-1] if ends else -1
    while i >= 0:
        rise.append(pairs[i])
        i = back[i]
    return rise[::-1]


class Template:
    """A notice's words and the keys of which every text that covers it holds at least ``votes``."""

    def __init__(self, license_id: str, notice: str):
        self.license_id = license_id
        self.words = [_plain(w) for w in _WORD.findall(notice)]
        self.missing = missing = int(len(self.words) * (1 - COVERED) + 1e-9)
        self.votes = len(self.words) // 5 if len(self.words) > LONG else 1
        by_length = sorted(range(len(self.words)), key=lambda i: -len(self.words[i]))
        self.keys: dict[str, list[int]] = {}
        for i in by_length[:missing + self.votes]:
            self.keys.setdefault(self.words[i], []).append(i)
        self.telling = self._telling_runs()
        self.names = {self.words[i] for run in self.telling for i in run if self.words[i].isalpha()}
        self.plain_words = {w for w in self.words if w.isalpha()}

    def _telling_runs(self) -> list[range]:
        """Places of the words that tell this license from others: names, and the version after the first."""
        head = " ".join(self.words if self.votes == 1 else self.words[:TITLE_WORDS])
        spans = [m.span() for m in _TELLING.finditer(head)]
        if spans:
            version = re.compile(r"(?<= )\d[\d.]*(?= |$)").search(head, spans[0][1], spans[0][1] + 100)
            spans += [version.span()] if version else []
        return [range(head.count(" ", 0, s), head.count(" ", 0, e) + 1) for s, e in spans]

    def _told(self, text: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all telling words have their place, with no other version among them."""
        place = {j: i for i, j in pairs}
        for run in self.telling:
            at = [place.get(j, -1) for j in run]
            if at[0] < 0 or at != list(range(at[0], at[0] + len(at))):
                return False
        told = [place[j] for run in self.telling for j in run]
        matched = set(place.values())
        return not told or all(i in matched or not text[i][0].isdigit() for i in range(min(told), max(told)))

    def may_be_in(self, present: set[str]) -> bool:
        """Whether a text of these words has enough of the notice's."""
        return self.names <= present and len(self.plain_words - present) <= self.missing

    def _starts(self, places: dict[str, list[int]], slack: int) -> list[int]:
        """Where in the text the notice may begin."""
        starts = sorted(i - k for key, at in self.keys.items() for i in places.get(key, []) for k in at)
        if self.votes == 1:
            return sorted(set(starts))
        likely, a = set(), 0
        while a < len(starts):
            middle, b = bisect_left(starts, starts[a] + 2 * slack), bisect_right(starts, starts[a] + 4 * slack)
            if b - a >= self.votes:
                likely |= {Counter(half).most_common(1)[0][0] for half in (starts[a:middle], starts[middle:b]) if half}
            a = middle
        return sorted(likely)

    def find(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[float, int, int, int]]:
        """(coverage, words matched, first word, end) wherever the text covers the notice."""
        slack = int(len(self.words) * SLACK) + 1
        for start in self._starts(places, slack):
            low, high = max(0, start - slack), min(len(words), start + len(self.words) + slack)
            pairs = patience_alignment(words[low:high], self.words)
            if len(pairs) >= COVERED * len(self.words) and self._told(words[low:high], pairs):
                yield len(pairs) / len(self.words), len(pairs), low + pairs[0][0], low + pairs[-1][0] + 1


def license_notices(text: str, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of each notice in the text, in characters.

    Where notices overlap, the one that matches more words holds, then the closer fit.
    """
    present = set(_LETTERS.findall(text.lower()))
    likely = [t for t in templates if t.may_be_in(present)]
    if not likely:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [_plain(text[s:e]) for s, e in spans]
    keys = {k for t in likely for k in t.keys}
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        if w in keys:
            places.setdefault(w, []).append(i)
    found = {(n, -(end - start), coverage, start, end, t.license_id)
             for t in likely for coverage, n, start, end in t.find(words, places)}
    taken: list[tuple[int, int]] = []
    notices = []
    for _, _, coverage, start, end, license_id in sorted(found, reverse=True):
        if all(end <= s or start >= e for s, e in taken):
            taken.append((start, end))
            notices.append((license_id, coverage, spans[start][0], spans[end - 1][1]))
    return sorted(notices, key=lambda n: n[2])


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, coverage, start, end) for each license notice in a whole text.

    Documents without a notice, null and empty ones included, have no row. ``start`` and
    ``end`` are character offsets, the end exclusive.
    """
    known = [notices] if notices else [NOTICES, full_texts()]
    templates = [Template(k, n) for some in known for k, all_of in some.items() for n in all_of]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [(doc_id, *notice) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for notice in license_notices(text, templates)]
            if rows:
                types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "license", "coverage", "start", "end"])

    return id_and_text(docs).mapInArrow(scanned, "doc_id long, license string, coverage double, start long, end long")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_notices(read_corpus(spark, data_dir))
