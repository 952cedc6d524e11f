"""License notices in documents, found by patience alignment with notice templates.

Template and text are aligned on the words that occur once in both: the longest
run of them in the same order anchors the alignment, and the gaps between anchors
are aligned in the same way. The share of template words matched is the coverage.

A notice that covers the template well enough must contain one of any sufficiently
large set of its words. The template words that are rarest in the document mark
the places worth aligning, so long documents stay cheap. A notice may hold up to a
quarter more words than its template; one that is wordier still is found by the name of
the license in it, as the usual names are templates too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable
from importlib import resources

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from lendscope.llm.storage import bounded_batches
from lendscope.llm.words import plain_words

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your "
    "option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{kind} Public License for more details. You should have received a copy of the GNU {kind} Public License along "
    "with this {work}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = {
    "gpl-2.0": ("program", "General", "2"), "gpl-3.0": ("program", "General", "3"),
    "lgpl-2.1": ("library", "Lesser General", "2.1"), "lgpl-3.0": ("library", "Lesser General", "3"),
    "agpl-3.0": ("program", "Affero General", "3"),
}
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
_CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
_CREATIVE_COMMONS_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

#: Names by which texts mention a license. Each must be present word by word.
LICENSE_NAMES = {
    "agpl-3.0": ["AGPLv3", "AGPL v3", "AGPL 3", "AGPL version 3", "GNU Affero General Public License v3"],
    "apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache License v2", "Apache 2.0"],
    "bsd": ["BSD License"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD"],
    "cc0-1.0": ["CC0 1.0", "CC0"],
    "gpl-2.0": ["GPLv2", "GPL v2", "GPL 2", "GPL version 2", "GNU General Public License v2"],
    "gpl-3.0": ["GPLv3", "GPL v3", "GPL 3", "GPL version 3", "GNU General Public License v3"],
    "isc": ["ISC License"],
    "lgpl-2.1": ["LGPLv2.1", "LGPL v2.1", "LGPL 2.1", "LGPL version 2.1", "GNU Lesser General Public License v2.1"],
    "lgpl-3.0": ["LGPLv3", "LGPL v3", "LGPL 3", "LGPL version 3", "GNU Lesser General Public License v3"],
    "mit": ["MIT License"],
    "mpl-2.0": ["MPL 2.0", "MPLv2", "Mozilla Public License 2.0", "Mozilla Public License version 2.0"],
    "unlicense": ["The Unlicense"],
    **{
        f"cc-{kind.lower()}-{version}": [
            f"CC {kind} {version}",
            f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split('-'))} {version}",
        ] for kind in _CREATIVE_COMMONS for version in _CREATIVE_COMMONS_VERSIONS
    },
}


def _name_templates() -> dict[str, str]:
    """A template for each name of a license, its identifier in source files included."""
    return {
        f"{name}-name-{i}": phrase for name, phrases in LICENSE_NAMES.items()
        for i, phrase in enumerate([f"SPDX-License-Identifier: {name}", *phrases])
    }


def license_of(notice: str) -> str:
    """The license that a template of :data:`NOTICES` stands for."""
    return re.sub(r"-(short|header|text|permission|name-[0-9]+)$", "", notice)


def _license_texts() -> dict[str, str]:
    """Whole license texts, from the files beside this module."""
    files = resources.files("lendscope.llm").joinpath("licenses").iterdir()
    return {f"{f.name.removesuffix('.txt')}-text": f.read_text(encoding="utf-8") for f in files if f.name.endswith(".txt")}


#: Wording of common license notices: short ones, the standard headers of source files, and whole texts.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "bsd": "Released under the BSD License.",
    "bsd-2-clause": "Released under the BSD 2-Clause License.",
    "bsd-3-clause": "Released under the BSD 3-Clause License.",
    "cc0-1.0": "Released under CC0 1.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "isc": "Released under the ISC License.",
    "mit": "Released under the MIT License.",
    "mit-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "mpl-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "mpl-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "unlicense": "Released under the Unlicense.",
    **{f"cc-{kind.lower()}-4.0": f"Licensed under CC {kind} 4.0." for kind in _CREATIVE_COMMONS},
    **{f"{name}-short": f"Licensed under the GNU {kind} Public License, version {v}." for name, (_, kind, v) in _GNU.items()},
    **{f"{name}-header": _GNU_HEADER.format(work=work, kind=kind, version=v) for name, (work, kind, v) in _GNU.items()},
    **_license_texts(),
    **_name_templates(),
}

#: What tells a notice from similar ones of other licenses: phrases that must be present word by word.
NAMES = {
    "apache-2.0": ["Apache License Version 2.0"],
    "apache-2.0-header": ["Apache License Version 2.0"],
    "bsd": ["BSD License"],
    "bsd-2-clause": ["BSD 2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause"],
    "cc0-1.0": ["CC0 1.0"],
    "gpl-3.0": ["GNU General Public License version 3"],
    "isc": ["ISC"],
    "mit": ["MIT"],
    "mpl-2.0": ["Mozilla Public License version 2.0"],
    "mpl-2.0-header": ["Mozilla Public License v. 2.0"],
    "unlicense": ["Unlicense"],
    **{f"cc-{kind.lower()}-4.0": [f"CC {kind} 4.0"] for kind in _CREATIVE_COMMONS},
    **{f"{name}-short": [f"GNU {kind} Public License version {v}"] for name, (_, kind, v) in _GNU.items()},
    **{f"{name}-header": [f"GNU {kind} Public License", f"version {v}"] for name, (_, kind, v) in _GNU.items()},
    **{name: [phrase] for name, phrase in _name_templates().items()},
}

_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (sorted by first) whose second parts increase: patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        back[i] = piles[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(second)
            piles.append(i)
        else:
            tops[pile], piles[pile] = second, i
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Matched positions ``(in template, in text)``, increasing in both."""
    matches = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(template[a:b]), Counter(text[c:d])
        places = {w: i for i, w in enumerate(text[c:d], c) if theirs[w] == 1}
        anchors = _increasing([
            (i, places[w]) for i, w in enumerate(template[a:b], a) if ours[w] == 1 and w in places
        ])
        matches.extend(anchors)
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps.extend((p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]))
    return sorted(matches)


def _place_of(phrase: list[bytes], words: list[bytes]) -> range:
    """Positions of the first occurrence of ``phrase`` in ``words``."""
    start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    return range(start, start + len(phrase))


class NoticeFinder:
    """Finds notices of which at least ``coverage`` of the words are present, and all of their ``names``."""

    def __init__(self, notices: dict[str, str], coverage: float = 0.8, names: dict[str, list[str]] | None = None) -> None:
        self.coverage = coverage
        self.templates = {name: words for name, text in notices.items() if (words := plain_words(text))}
        self.counts = {name: Counter(words) for name, words in self.templates.items()}
        self.names = {
            name: [_place_of(plain_words(p), self.templates[name]) for p in phrases] for name, phrases in (names or {}).items()
        }
        self.vocabulary = frozenset(w for words in self.templates.values() for w in words)

    def _named(self, name: str, matches: list[tuple[int, int]]) -> bool:
        """Whether the phrases that name the license are matched without a gap."""
        found = dict(matches)
        return all(
            place[0] in found and all(found.get(i) == found[place[0]] + i - place[0] for i in place)
            for place in self.names.get(name, ())
        )

    def _places(self, name: str, positions: dict[bytes, list[int]]) -> list[tuple[int, int]]:
        """Merged stretches of the text that can hold the template."""
        template = self.templates[name]
        size = len(template)
        missing = int(size * (1 - self.coverage) + 1e-9)
        lacking = 0
        for w, n in self.counts[name].items():
            lacking += max(0, n - len(positions.get(w, ())))
            if lacking > missing:
                return []
        rarest = sorted(range(size), key=lambda i: len(positions.get(template[i], ())))[:missing + 1]
        starts = sorted({(max(0, p - i - size // 4 - 1), p - i + size + size // 4 + 1)
                         for i in rarest for p in positions.get(template[i], ())})
        merged: list[tuple[int, int]] = []
        for start, end in starts:
            # A stretch is not merged into one that could hold two notices, whose words would no longer be unique.
            if merged and start < merged[-1][1] and end - merged[-1][0] <= 2 * size:
                merged[-1] = (merged[-1][0], end)
            else:
                merged.append((start, end))
        return merged

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """``(notice, first word, end word, coverage)``; of overlapping finds the one with most matched words."""
        words = plain_words(text)
        positions = defaultdict(list)
        for i, w in enumerate(words):
            if w in self.vocabulary:
                positions[w].append(i)
        found = []
        for name, template in self.templates.items():
            for start, end in self._places(name, positions):
                matches = align(template, words[start:end])
                share = len(matches) / len(template)
                if share >= self.coverage and self._named(name, matches):
                    found.append((len(matches), share, name, start + matches[0][1], start + matches[-1][1] + 1))
        best: list[tuple[str, int, int, float]] = []
        for _, share, name, start, end in sorted(found, key=lambda f: (-f[0] * f[1], f[2], f[3])):
            if all(end <= s or start >= e for _, s, e, _ in best):
                best.append((name, start, end, share))
        return sorted(best, key=lambda f: f[1])


def license_notices(text: Column, notices: dict[str, str] | None = None, coverage: float = 0.8) -> Column:
    """Notices in a text column: array of license, start and end (characters, end exclusive) and coverage.

    NULL and empty texts have none. A notice that occurs several times is listed
    each time. Without ``notices`` the usual licenses are looked for, each reported by
    one name whatever the wording.
    """
    usual = notices is None
    finder = NoticeFinder(NOTICES, coverage, NAMES) if usual else NoticeFinder(notices, coverage)

    @pandas_udf("array<struct<license:string,start:int,end:int,coverage:double>>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([_spans(finder, t, license_of if usual else str) for t in texts], dtype=object)

    bounded_batches()
    return run(text)


def _spans(finder: NoticeFinder, text: str | None, named: Callable[[str], str]) -> list[dict]:
    found = finder.find(text)
    if not found:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    return [
        {"license": named(name), "start": spans[start][0], "end": spans[end - 1][1], "coverage": share}
        for name, start, end, share in found
    ]
