"""License scan: winnowed fingerprints find candidates, banded alignment confirms them.

Every license text and notice is cut into sections, and these into short runs of
words. Winnowing keeps the smallest hash of each few neighbouring runs, and an
inverted index holds where in which section each kept run stands. A document looks
up its own runs; enough hits name a section and the place where it would begin.
There the section is aligned with the document word by word, within a band that
allows for inserted, missing and changed words. Sections found in their order make
up the text, so words put between them do not hide it.

Relatives share most of their words. All of them are aligned, and the one that
explains the most words with the fewest missing gives the name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame

from cartlens.llm.contamination import words
from cartlens.llm.texts import map_texts

RUN_WORDS = 3
WINNOW = 3
BAND = 8
SECTION_WORDS = 100
MIN_COVERAGE = 0.8

_GNU = """This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} Public License as
published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."""
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(name: str, version: str, notice: str) -> tuple[str, ...]:
    short = f"licensed under the GNU {name} Public License"
    return (f"This work is {short}, version {version}", f"{short} v{version}", notice)


# Notices that name a license, by SPDX identifier.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": ("Released under the MIT License", "Licensed under the MIT License"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    "GPL-2.0": _gnu("General", "2", _GNU.format("program", ";", "General", ";", "2")),
    "GPL-3.0": _gnu("General", "3", _GNU.format("program", ":", "General", ",", "3")),
    "LGPL-2.0": _gnu("Library General", "2", _GNU.format("library", ";", "Library General", ";", "2")),
    "LGPL-2.1": _gnu("Lesser General", "2.1", _GNU.format("library", ";", "Lesser General", ";", "2.1")),
    "LGPL-3.0": _gnu("Lesser General", "3", _GNU.format("library", ":", "Lesser General", ",", "3")),
    "AGPL-3.0": _gnu("Affero General", "3", _GNU.format("program", ":", "Affero General", ",", "3")),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "ISC": ("Released under the ISC License", "Licensed under the ISC License"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "CC0-1.0": ("Licensed under CC0 1.0", "Released under CC0 1.0", "dedicated to the public domain under CC0 1.0 Universal"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "EPL-2.0": (
        "made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License 2.0",
    ),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1",),
} | {
    f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}",
        f"licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License",
    )
    for short, name in _CC.items()
    for version in ("3.0", "4.0")
}

# Licenses whose tags are known, besides those with a notice or a text.
TAGGED = (
    "0BSD", "AFL-3.0", "Artistic-2.0", "BSD-4-Clause", "CDDL-1.0", "EPL-1.0",
    "EUPL-1.2", "MIT-0", "MS-PL", "NCSA", "PSF-2.0", "WTFPL", "Zlib",
)

# Parts of a text that often stand alone. Their coverage is their share of the whole text.
EXCERPTS: dict[str, tuple[str, ...]] = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    "Apache-2.0": (
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    ),
    "BSD-2-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    ),
}


def _templates() -> dict[str, tuple[str, ...]]:
    """Notices, SPDX tag and whole text of every license, as far as it has them."""
    folder = files("cartlens.llm").joinpath("license_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8").strip() for f in folder.iterdir()}
    names = sorted({*NOTICES, *TAGGED, *texts})
    return {
        n: (*NOTICES.get(n, ()), f"SPDX-License-Identifier: {n}", *([texts[n]] if n in texts else [])) for n in names
    }


TEMPLATES = _templates()

_WORD = re.compile(r"[a-zA-Z0-9\u0080-\U0010ffff]+")


def run_hashes(ids: np.ndarray) -> np.ndarray:
    """Hash of every run of words, from the words' numbers; runs with an unknown word (-1) get 0."""
    n = len(ids) - RUN_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(RUN_WORDS):
        part = ids[k : k + n]
        h = h * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64) + np.uint64(1)
        known &= part >= 0
    return np.where(known, h ^ (h >> np.uint64(29)), np.uint64(0))


def winnow(hashes: np.ndarray) -> list[int]:
    """Positions of the smallest hash of every ``WINNOW`` neighbours, the last one on ties."""
    windows = max(len(hashes) - WINNOW + 1, 1)
    return sorted({i + int(len(w) - 1 - np.argmin(w[::-1])) for i in range(windows) for w in [hashes[i : i + WINNOW]]})


def align(template: np.ndarray, doc: np.ndarray, begin: int, band: int = BAND) -> tuple[int, int, int, int]:
    """Best local alignment near the diagonal at ``begin``: (score, matched words, first and end word in the document).

    A matched word counts 1, a changed, missing or inserted one -1. Only cells
    within ``band`` words of the diagonal are filled.
    """
    width = 2 * band + 1
    empty = (0, 0, 0, 0)
    row, best = [empty] * (width + 1), empty
    low = max(begin - band, 0)
    near = doc[low : max(begin + len(template) + band, 0)].tolist()
    for i, word in enumerate(template.tolist()):
        new, left = [], empty
        for j in range(width):
            at = begin + i + j - band
            if 0 <= at < len(doc):
                s, m, first, _ = row[j]
                hit = near[at - low] == word
                cell = (s + 1, m + 1, first if s else at, at + 1) if hit else (s - 1, m, first, row[j][3])
                for s, m, first, end in (row[j + 1], left):
                    if s - 1 > cell[0]:
                        cell = (s - 1, m, first, end)
                left = cell if cell[0] > 0 else empty
            else:
                left = empty
            new.append(left)
            if left > best:
                best = left
        row = [*new, empty]
    return best


class LicenseIndex:
    """Sections of the templates as word numbers, and the places of their winnowed runs."""

    def __init__(self, templates: dict[str, tuple[str, ...]], excerpts: dict[str, tuple[str, ...]]):
        self.number: dict[bytes, int] = {}
        # License, words, words of the text that coverage counts on, and the words of a notice that tell the version.
        self.templates: list[tuple[str, int, int, set[int]]] = []
        # Template, place in it, words, and the hits needed for an alignment.
        self.sections: list[tuple[int, int, np.ndarray, int]] = []
        hashes, places = [], []
        for name, texts in templates.items():
            longest = max((len(words(t.encode())) for t in texts), default=0)
            for text in (*texts, *excerpts.get(name, ())):
                ids = np.array([self.number.setdefault(w, len(self.number)) for w in words(text.encode())], np.int64)
                known = {self.number[w] for w in words(name.encode()) if w in self.number}
                telling = known & set(ids.tolist()) if len(ids) <= SECTION_WORDS else set()
                self.templates.append((name, len(ids), len(ids) if text in texts else max(longest, len(ids)), telling))
                begin = 0
                for part in np.array_split(ids, -(-len(ids) // SECTION_WORDS) or 1):
                    runs = run_hashes(part)
                    kept = winnow(runs) if len(runs) else []
                    hashes += [int(runs[at]) for at in kept]
                    places += [(len(self.sections), at) for at in kept]
                    self.sections.append((len(self.templates) - 1, begin, part, max(1, len(kept) // 10)))
                    begin += len(part)
        order = np.argsort(np.array(hashes, np.uint64), kind="stable")
        self.hashes = np.array(hashes, np.uint64)[order]
        self.places = np.array(places, np.int64).reshape(-1, 2)[order]

    def _candidates(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """(section, first word) of every place where enough runs of a section lie close to one diagonal."""
        runs = run_hashes(ids)
        at = np.flatnonzero(runs)
        first = np.searchsorted(self.hashes, runs[at])
        n = np.searchsorted(self.hashes, runs[at], side="right") - first
        hits = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        section, begin = self.places[hits, 0], np.repeat(at, n) - self.places[hits, 1]
        order = np.lexsort((begin, section))
        section, begin = section[order], begin[order]
        able = self._with_telling_words(ids, section, begin)
        section, begin = section[able].tolist(), begin[able].tolist()
        out, i = [], 0
        while i < len(section):
            _, _, text, needed = self.sections[section[i]]
            reach, end = begin[i] + _band(text) // 2, i + 1
            while end < len(section) and section[end] == section[i] and begin[end] <= reach:
                end += 1
            close = end
            while close < len(section) and section[close] == section[i] and begin[close] <= begin[i] + _band(text):
                close += 1
            if close - i >= needed:
                out.append((section[i], begin[(i + end) // 2]))
                i = end
            else:
                i += 1
        return out

    def _with_telling_words(self, ids: np.ndarray, section: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Which hits, sorted by section, have all words near them that tell their notice from others."""
        able = np.ones(len(section), bool)
        places: dict[int, np.ndarray] = {}
        for s in np.unique(section).tolist():
            template, _, text, _ = self.sections[s]
            mine = slice(*np.searchsorted(section, [s, s + 1]))
            low, high = begin[mine] - 2 * _band(text), begin[mine] + len(text) + 2 * _band(text)
            for word in self.templates[template][3]:
                if word not in places:
                    places[word] = np.flatnonzero(ids == word)
                able[mine] &= np.searchsorted(places[word], low) < np.searchsorted(places[word], high)
        return able

    def find(self, ids: np.ndarray) -> list[tuple[int, int, int, str, float]]:
        """(first word, end word, matched words, license, coverage) of every license found, without overlap."""
        parts: dict[int, list[tuple[int, int, int, int, int]]] = {}
        for section, begin in self._candidates(ids):
            template, place, text, _ = self.sections[section]
            if begin >= 0 and np.array_equal(ids[begin : begin + len(text)], text):
                score, matched, first, end = len(text), len(text), begin, begin + len(text)
            else:
                score, matched, first, end = align(text, ids, begin, _band(text))
            if score > 0 and 2 * matched >= len(text):
                parts.setdefault(template, []).append((first, end, place, matched, score))
        found = []
        for template, hits in parts.items():
            name, size, whole, telling = self.templates[template]
            for first, end, matched, score in _chains(hits):
                if matched >= MIN_COVERAGE * size and telling <= set(ids[first:end].tolist()):
                    found.append((score - (size - matched), matched / whole, first, end, matched, name))
        # Findings taken so far do not overlap, so only the two neighbours of a new one can.
        taken: list[tuple[int, int, int, str, float]] = []
        for _, coverage, first, end, matched, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            at = bisect_left(taken, (first,))
            if (at == 0 or taken[at - 1][1] <= first) and (at == len(taken) or taken[at][0] >= end):
                taken.insert(at, (first, end, matched, name, coverage))
        return taken


def _band(text: np.ndarray) -> int:
    return min(BAND, max(1, len(text) // 4))


def _chains(hits: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Join sections that follow each other in template and document: (first, end, matched words, score)."""
    chains: list[list[int]] = []
    live: list[list[int]] = []
    last = max(place for _, _, place, _, _ in hits)
    for first, end, place, matched, score in sorted(hits):
        # Chains too far back for even the last section are complete.
        live = [c for c in live if c[2] < last and first - c[1] <= last - c[2] + SECTION_WORDS]
        # A section may be missing, and as many words as one may stand in between.
        fits = [
            c for c in live
            if place > c[2] and first >= c[1] - BAND and first - c[1] <= place - c[2] + SECTION_WORDS
        ]
        if fits:
            best = max(fits, key=lambda c: c[3])
            best[1:] = [max(end, best[1]), place, best[3] + matched, best[4] + score]
        else:
            chains.append([first, end, place, matched, score])
            live.append(chains[-1])
    return [(first, end, matched, score) for first, end, _, matched, score in chains]


def _scanner(index: LicenseIndex) -> Callable[[bytes], tuple[int, list[dict]]]:
    def scan(raw: bytes) -> tuple[int, list[dict]]:
        found_words = words(raw)
        ids = np.fromiter((index.number.get(w, -1) for w in found_words), np.int64, len(found_words))
        found = index.find(ids)
        if not found:
            return 0, []
        places = [m.span() for m in _WORD.finditer(raw.decode("utf-8", "replace"))]
        return len(found), [
            {"license": name, "coverage": c, "matched_words": n, "start": places[a][0], "end": places[b - 1][1]}
            for a, b, n, name, c in found
        ]

    return scan


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    excerpts: dict[str, tuple[str, ...]] = EXCERPTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, n_licenses, licenses``: one row per row of ``docs``.

    ``licenses`` lists each license text or notice found: its identifier, the
    share of its words matched (for one of the ``excerpts``, the share of the
    license's longest template), their number, and the span in code points (end
    exclusive). Overlapping findings keep the one that matches best. Null and
    empty texts have none; the same notice twice in a text is listed twice.
    Templates of fewer than ``RUN_WORDS`` words are never found. Every task gets
    the index of the templates, whose size does not depend on the documents.
    """
    index = LicenseIndex(templates, excerpts)
    found = "licenses ARRAY<STRUCT<license: STRING, coverage: DOUBLE, matched_words: INT, start: INT, end: INT>>"
    return map_texts(docs, id_col, text_col, f"n_licenses INT, {found}", lambda: _scanner(index))
