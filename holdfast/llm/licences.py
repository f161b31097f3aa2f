"""Licence notices in texts, by Dice coefficient over word bigrams.

Texts and templates are reduced to lower-case words; a bigram counts as often as
it stands there. Passages of every length are compared. One of ``n`` bigrams
shares at most ``n`` of a template's ``k``, so to reach the coefficient ``d`` it
has between ``k * d / (2 - d)`` and ``k * (2 - d) / d`` bigrams and shares at
least the former number. Places with fewer of the template's bigrams close
together are left out at once.

Short notices of different licences are near each other too. So a passage only
counts for a notice if it has the same telling words: names of licences, version
numbers, and words such as NonCommercial.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERMITTED = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met")
BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files")
MIT_REST = (
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission "
    "notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
    "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
             "fee is hereby granted")
ISC_REST = (
    ", provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
    "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
    "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")


def gnu_headers(licence: str, name: str, version: str, work: str = "program") -> tuple[tuple[str, str], ...]:
    """The header that the GNU licences ask for in each file: its first paragraph, for two wordings, and the whole."""
    grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    later = (f"{grant} as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.")
    rest = (f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should "
            f"have received a copy of the GNU {name} along with this {work}.")
    only = f"{grant} version {version} as published by the Free Software Foundation"
    return (licence, later), (licence, only), (licence, f"{later} {rest}")


# Licences with versions: identifier, full name, versions.
VERSIONED = (
    ("Apache", "Apache License", ("2.0", "1.1", "1.0")),
    ("GPL", "GNU General Public License", ("3.0", "2.0", "1.0")),
    ("LGPL", "GNU Lesser General Public License", ("3.0", "2.1")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("MPL", "Mozilla Public License", ("2.0", "1.1")),
)
# Creative Commons licences: identifier and full name; and how their versions are called.
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"))
SHORT_NAMES = (("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
               ("BSD-3-Clause", "BSD 3-Clause License"), ("Unlicense", "The Unlicense"))


def name_notices() -> tuple[tuple[str, str], ...]:
    """Notices that call a licence by its name or identifier."""
    found = [(key, f"Licensed under the {name}") for key, name in SHORT_NAMES[:4]] + list(SHORT_NAMES[2:4])
    for key, name, versions in VERSIONED:
        for version in versions:
            number = version.removesuffix(".0")
            found += [(f"{key}-{version}", notice) for notice in (
                f"licensed under the {name}, version {number}", f"{name}, version {number}", f"{name} v{number}")]
    for key, name in CREATIVE_COMMONS:
        for version, kind in CC_VERSIONS:
            found += [(f"CC-{key}-{version}", f"Creative Commons {name} {version} {kind} License"),
                      (f"CC-{key}-{version}", f"Licensed under CC {key} {version}")]
    known = dict.fromkeys([key for key, _ in (*SHORT_NAMES, *found)] + ["CC0-1.0"])
    return (*found, *((key, f"SPDX-License-Identifier: {key}") for key in known))


# Licence identifiers, the notices by which texts refer to them, and short licences as a whole.
TEMPLATES = (
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT} {MIT_REST}"),
    ("ISC", ISC_GRANT),
    ("ISC", f"{ISC_GRANT} {ISC_REST}"),
    ("BSD-3-Clause", PERMITTED),
    ("BSD-3-Clause", f"{PERMITTED}: {BSD_CLAUSES} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"{PERMITTED}: {BSD_CLAUSES} {BSD_DISCLAIMER}"),
    *gnu_headers("GPL-3.0", "General Public License", "3"),
    *gnu_headers("GPL-2.0", "General Public License", "2"),
    *gnu_headers("LGPL-3.0", "Lesser General Public License", "3"),
    *gnu_headers("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    *gnu_headers("AGPL-3.0", "Affero General Public License", "3"),
    # A notice without a version leaves the choice of it open.
    ("GPL-1.0-or-later", "licensed under the GNU General Public License"),
    *name_notices(),
)

NOTICE_WORDS = 20  # templates up to this length must agree in their telling words
SAME_WORDS = {b"nc": b"noncommercial", b"sa": b"sharealike", b"nd": b"noderivatives", b"noderivs": b"noderivatives"}
TELLING = {*SAME_WORDS.values(), *b"lesser affero apache mozilla mit isc bsd gpl lgpl agpl mpl unlicense cc0".split()}
VERSION = re.compile(rb"v?([0-9]+)")


def telling_words(words: list[bytes], start: int = 0, end: int | None = None) -> set[bytes]:
    """The telling words from ``start`` to ``end`` and in a version right behind; zeros don't count."""
    found, end = set(), len(words) if end is None else end
    for place in range(start, min(end + 4, len(words))):
        word, number = SAME_WORDS.get(words[place], words[place]), VERSION.fullmatch(words[place])
        if place >= end and not number and word not in (b"v", b"version"):
            break
        if number or word in TELLING:
            found.add(number[1] if number else word)
    return found - {b"0"}


_SPACED = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Lower-case words; every ASCII sign but letters and digits separates them."""
    return text.translate(_SPACED).lower().split()


class TemplateScanner:
    """Finds the passages of a text that come near a template."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        words = [normal_words(text.encode()) for _, text in templates]
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for ws in words for w in ws}))}
        pairs = [self.pairs(np.array([self.number[w] for w in known])) for known in words]
        self.known = np.unique(np.concatenate(pairs))
        self.templates = [(name, len(p), np.bincount(np.searchsorted(self.known, p), minlength=len(self.known)),
                           telling_words(known) if len(known) <= NOTICE_WORDS else None)
                          for (name, _), p, known in zip(templates, pairs, words)]

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """One number for each two neighbouring words; 0 where a word is in no template."""
        return np.where((numbers[:-1] > 0) & (numbers[1:] > 0), numbers[:-1] * (len(self.number) + 1) + numbers[1:], 0)

    def near(self, places: np.ndarray, bigrams: np.ndarray, size: int,
             times: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """``shared, dice, -start, bigrams`` of the best passage from each place where one reaches the coefficient.

        ``times`` tells how often each of the ``bigrams`` at ``places`` stands in the template of ``size`` bigrams.
        """
        fewest = size * self.least / (2 - self.least) - 1e-9
        longest = int(size * (2 - self.least) / self.least + 1e-9)
        held = times[bigrams] > 0
        if np.count_nonzero(held) < fewest:
            return
        places, bigrams = places[held], bigrams[held]
        ends = np.searchsorted(places, places + longest)
        starts = np.flatnonzero(ends - np.arange(len(places)) >= fewest)
        if not len(starts):
            return
        # A bigram is shared unless the passage has it as often before as the template does.
        order = np.argsort(bigrams, kind="stable")
        earlier = np.arange(len(order)) - times[bigrams[order]]
        repeated = (earlier >= 0) & (bigrams[order[np.maximum(earlier, 0)]] == bigrams[order])
        full_from = np.full(len(places), -1)
        full_from[order[repeated]] = places[order[earlier[repeated]]]
        for i in starts:
            shared = np.cumsum(full_from[i:ends[i]] < places[i])
            length = places[i:ends[i]] - places[i] + 1
            dice = 2 * shared / (length + size)
            reached = np.flatnonzero(dice >= self.least)
            if len(reached):
                best = reached[np.lexsort((dice[reached], shared[reached]))[-1]]
                yield int(shared[best]), float(dice[best]), -int(places[i]), int(length[best])

    def __call__(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """``licence, dice, start, words`` of each passage found.

        Where several overlap, the one that shares most bigrams with its template counts, then the nearest.
        """
        words = normal_words(text)
        pairs = self.pairs(np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words)))
        places = np.flatnonzero(pairs)
        bigrams = np.minimum(np.searchsorted(self.known, pairs[places]), len(self.known) - 1)
        held = self.known[bigrams] == pairs[places]
        places, bigrams = places[held], bigrams[held]
        found = [(*passage, name) for name, size, times, telling in self.templates
                 for passage in self.near(places, bigrams, size, times)
                 if telling is None or telling == telling_words(words, -passage[2], -passage[2] + passage[3] + 1)]
        chosen, taken = [], np.zeros(len(words), bool)
        for _, dice, start, length, name in sorted(found, reverse=True):
            passage = taken[-start:-start + length + 1]
            if not passage.any():
                passage[:] = True
                chosen.append((name, dice, -start, length + 1))
        return sorted(chosen, key=lambda x: x[2])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``id, found`` for every row of ``docs``.

    ``found`` lists the licence notices in the order of the text, each as
    ``licence, dice, start, words`` (the first word's number, and how many).
    It is empty for a text without a notice and for a NULL or empty text.
    Repeated rows and NULL ids are scanned like any other. Other columns are not read.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = TemplateScanner(templates, least)
        keys = ("licence", "dice", "start", "words")
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [
                [dict(zip(keys, x)) for x in scanner(t)] for t in batch["text"]]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(scan, "id long, found array<struct<licence: string, dice: double, start: int, words: int>>")
