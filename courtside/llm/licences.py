"""Licence scans: passages compared with licence templates by the Dice coefficient."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows

#: Least Dice coefficient over word bigrams for a match.
LEAST_DICE = 0.8

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission. """

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""


def gnu_header(work: str, licence: str, version: str) -> str:
    """The notice that the GNU licences ask for at the top of each source file."""
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms
of the GNU {licence} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version. This {work} is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} Public License for more
details."""


#: Licence names and the notices and texts that state them.
TEMPLATES = (
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", gnu_header("program", "General", "3")),
    ("GPL-2.0", gnu_header("program", "General", "2")),
    ("LGPL-3.0", gnu_header("library", "Lesser General", "3")),
    ("LGPL-2.1", gnu_header("library", "Lesser General", "2.1")),
    ("LGPL-2.0", gnu_header("library", "Library General", "2")),
    ("AGPL-3.0", gnu_header("program", "Affero General", "3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", BSD_GRANT + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-2-Clause", BSD_GRANT + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("Proprietary", "All rights reserved."),
)

WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")


def bigrams(text: str) -> list[tuple[str, str]]:
    """Word pairs of the normalised text: lower case, punctuation and spacing ignored."""
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


class LicenceMatcher:
    """Finds the passages of a text that match a template."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = [(name, Counter(bigrams(text))) for name, text in templates]
        self.sizes = [sum(pairs.values()) for _, pairs in self.templates]
        self.holding: dict[tuple[str, str], list[int]] = {}
        for number, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.holding.setdefault(pair, []).append(number)

    def runs(self, text: str) -> Iterator[tuple[int, list[tuple[int, int, list]]]]:
        """Templates with neighbouring sentences (start, end, bigrams) that each mostly holds."""
        open_runs: dict[int, list[tuple[int, int, list]]] = {}
        for sentence in SENTENCE.finditer(text):
            pairs = bigrams(sentence[0])
            held: Counter[int] = Counter()
            for pair in pairs:
                held.update(self.holding.get(pair, ()))
            for number in [n for n in open_runs if 2 * held[n] <= len(pairs) and pairs]:
                yield number, open_runs.pop(number)
            for number, n in held.items():
                if 2 * n > len(pairs):
                    open_runs.setdefault(number, []).append((sentence.start(), sentence.end(), pairs))
        yield from open_runs.items()

    def passages(self, number: int, run: list[tuple[int, int, list]]) -> Iterator[tuple[float, int, int]]:
        """(Dice coefficient, start, end) of all stretches of a run that match its template."""
        template, size = self.templates[number][1], self.sizes[number]
        # 2 * min / (a + b) bounds the coefficient, so a run that holds too little of the template
        # needs no comparison, and no stretch grows far beyond the template.
        most = sum(len(pairs) for _, _, pairs in run)
        if 2 * most < self.least * (size + most):
            return
        most = sum((template & Counter(pair for _, _, pairs in run for pair in pairs)).values())
        if 2 * most < self.least * (size + most):
            return
        for first, (start, _, _) in enumerate(run):
            seen: Counter[tuple[str, str]] = Counter()
            own = shared = 0
            for at in range(first, len(run)):
                _, end, pairs = run[at]
                own += len(pairs)
                if 2 * size < self.least * (size + own):
                    break
                for pair in pairs:
                    seen[pair] += 1
                    shared += seen[pair] <= template[pair]
                dice = 2 * shared / (size + own)
                if dice >= self.least:
                    yield dice, start, end

    def match(self, text: str) -> list[dict]:
        """The closest matches that do not overlap, by position."""
        found = [
            (-dice, start, end, self.templates[number][0])
            for number, run in self.runs(text)
            for dice, start, end in self.passages(number, run)
        ]
        kept: list[tuple] = []
        for dice, start, end, name in sorted(found):
            at = bisect(kept, (start, end))
            if (not at or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, name, -dice))
        return [
            {"licence": name, "start": start, "end": end, "dice": dice}
            for start, end, name, dice in kept
        ]


def scan_licences(
    documents: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least_dice: float = LEAST_DICE,
) -> DataFrame:
    """Licence statements of every text.

    Returns ``doc_id``, ``licences`` (distinct names, sorted) and ``passages`` with the licence,
    the character span and the Dice coefficient over word bigrams of each match.  Neighbouring
    sentences that mostly consist of a template's bigrams are compared together, in every stretch
    of about the template's size, so one-line notices and whole licence texts inside longer
    documents are found, also when they follow one another.  Of overlapping matches
    the closest counts, ties by position and name.  A null or empty text has none; every row
    gives one row.
    """

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        matcher = LicenceMatcher(templates, least_dice)
        for doc_id, text in given:
            found = matcher.match(text or "")
            yield doc_id, sorted({f["licence"] for f in found}), found

    return map_rows(
        documents.select("doc_id", "text"),
        rows,
        "doc_id bigint, licences array<string>, "
        "passages array<struct<licence: string, start: int, end: int, dice: double>>",
    )


def licence_report(documents: DataFrame) -> DataFrame:
    """``scan_licences`` with the number of passages and the closest match's coefficient."""
    return scan_licences(documents).select(
        "doc_id",
        "licences",
        F.size("passages").cast("bigint").alias("n_passages"),
        F.expr("array_max(transform(passages, p -> p.dice))").alias("best_dice"),
        "passages",
    )
