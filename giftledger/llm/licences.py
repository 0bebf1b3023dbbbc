"""Licences of files, from their own notices or the nearest directory that has one.

Lines of a file are compared with known notices by the cosine of their TF-IDF
vectors, and the whole text, its opening comment and its paragraphs with the
standard licence texts and headers. A file named like a licence file also licenses its directory, and files
without a notice of their own inherit from the nearest directory above them.
Everything is a DataFrame expression or an equality join.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftledger.sources.tables import stage

SIMILARITY = 0.8

#: Identifiers and the notices that announce them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}

#: Identifiers of the lines ``SPDX-License-Identifier``, and the names that stand as titles.
TITLES = {
    "0BSD": ["BSD Zero Clause License"], "AGPL-3.0": ["GNU Affero General Public License v3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"], "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"], "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"], "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License v2.0"], "GPL-3.0": ["GNU General Public License v3.0"], "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1"], "LGPL-3.0": ["GNU Lesser General Public License v3.0"],
    "MIT": ["MIT License", "The MIT License (MIT)"], "MPL-2.0": ["Mozilla Public License Version 2.0"], "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.

You should have received a copy of the GNU {0}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
_CC_HEADER = """This work is licensed under the Creative Commons {0} 4.0 International License. To view a copy of this license, visit
http://creativecommons.org/licenses/{1}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."""

#: Usual headers of source files; their first paragraph is enough.
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"), "GPL-2.0": _GNU_HEADER.format("", "2"), "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"), "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": _CC_HEADER.format("Attribution", "by"), "CC-BY-NC-4.0": _CC_HEADER.format("Attribution-NonCommercial", "by-nc"),
    "CC-BY-SA-4.0": _CC_HEADER.format("Attribution-ShareAlike", "by-sa"),
}

_WORD = r"[\p{L}\p{N}]+"
# A line such as "Copyright (c) 2020 A. Name"
_HOLDER = r"(?im)^[^\p{L}\p{N}\r\n]*(?:copyright\s*(?:\(c\)|©|\d{4})|©|\(c\)\s*\d{4}).*$"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({_WORD})"), F.lit(1))


def title_lines() -> list[tuple[str, str]]:
    """Licences with their titles and their lines ``SPDX-License-Identifier``."""
    names = [(name, name + end) for name in TITLES for end in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    return [(name, title) for name, titles in TITLES.items() for title in titles] + [(n, f"SPDX-License-Identifier: {x}") for n, x in names]


def standard_texts() -> list[tuple[str, str]]:
    """Licences with their full texts, their headers and the first paragraphs of these."""
    texts = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    # the text of the AGPL is that of the GPL but for its name and one section
    affero = re.sub(r"(?i)GNU General", "GNU Affero General", dict(texts)["GPL-3.0"])
    return [*texts, ("AGPL-3.0", affero), *HEADERS.items(), *((name, text.split("\n\n")[0]) for name, text in HEADERS.items() if "\n\n" in text)]


def notice_weights(notices: list[tuple[str, str]], least: float = 1.0) -> tuple[list[tuple[str, int, str, float, float]], float]:
    """Rows (word, number of the notice, licence, weight in the unit vector of the notice, idf), and the idf of any other word.

    With 0 for ``least``, words of all notices do not count.
    """
    words = [Counter(re.findall(r"[^\W_]+", text.lower())) for _, text in notices]
    spread = Counter(w for c in words for w in c)
    idf = {w: math.log(least + len(notices) / n) for w, n in spread.items()}
    rows = []
    for number, counts in enumerate(words):
        length = math.sqrt(sum((n * idf[w]) ** 2 for w, n in counts.items()))
        rows += [(w, number, notices[number][0], n * idf[w] / length, idf[w]) for w, n in counts.items()]
    return rows, math.log(least + len(notices))


def telling_words(weights: list[tuple[str, int, str, float, float]], similarity: float) -> list[str]:
    """Words of which every text that reaches ``similarity`` with a notice holds one, preferably heavy and long ones.

    Without them, what is left of the notice's unit vector is shorter than ``similarity``, and no cosine can exceed that length.
    """
    masses: dict[int, dict[str, float]] = {}
    for word, number, _, weight, _ in weights:
        masses.setdefault(number, {})[word] = weight**2
    found = set()
    for mass in masses.values():
        rest = 1.0
        for word in sorted(mass, key=lambda w: (-mass[w] * len(w) ** 4, w)):
            if rest < similarity**2 - 1e-8:
                break
            found.add(word)
            rest -= mass[word]
    return sorted(found)


def can_match(words: Column, weights: list[tuple[str, int, str, float, float]], similarity: float) -> Column:
    """Whether the ``words`` of a text leave room for ``similarity`` with any notice.

    The cosine with a notice is at most the length of the part of its unit vector that lies in the shared words.
    """
    bound = similarity**2 - 1e-8
    masses: dict[int, dict[str, float]] = {}
    for word, number, _, weight, _ in weights:
        masses.setdefault(number, {})[word] = weight**2
    # fewer words than the heaviest of a notice that reach the bound are never enough
    least = [1 + sum(total < bound for total in accumulate(sorted(m.values(), reverse=True))) for m in masses.values()]
    known = F.from_json(F.lit(json.dumps([{"words": list(m), "masses": list(m.values()), "least": n} for m, n in zip(masses.values(), least)])),
                        "array<struct<words: array<string>, masses: array<double>, least: int>>")

    def mass(notice: Column, found: Column) -> Column:
        shared = F.zip_with(notice["words"], notice["masses"], lambda w, m: F.when(F.array_contains(found, w), m).otherwise(0.0))
        return F.aggregate(shared, F.lit(0.0), lambda total, m: total + m)

    def enough(found: Column) -> Column:
        return (F.size(found) >= min(least)) & F.exists(
            known, lambda n: (F.size(F.array_intersect(n["words"], found)) >= n["least"]) & (mass(n, found) >= bound))

    # the lambda variable makes sure that the words are looked up once
    vocabulary, telling = (F.split(F.lit(" ".join(w)), " ") for w in (sorted({w[0] for w in weights}), telling_words(weights, similarity)))
    return F.exists(F.array(words), lambda w: (F.size(w) >= min(least)) & F.arrays_overlap(w, telling)
                    & F.exists(F.array(F.array_intersect(w, vocabulary)), enough))


def passages(text: Column) -> Column:
    """The whole text, its opening comment and its paragraphs, without lines that say who holds the copyright."""
    text = F.when(text.rlike(_HOLDER), F.regexp_replace(text, _HOLDER, "")).otherwise(text)

    def parts(text: Column) -> Column:
        lines = F.split(text, r"\R")
        code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*($|#|//|--|;|%|\*)")), False)
        comment = F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n")
        return F.array_distinct(F.concat(F.array(text, comment, F.regexp_extract(text, r"(?s)^\s*(?:#![^\n]*\n\s*)?(/\*.*?\*/|<!--.*?-->)", 1)),
                                         F.split(text, r"\R[^\p{L}\p{N}\r\n]*\R")))

    return F.flatten(F.transform(F.array(text), parts))


def own_licences(files: DataFrame, notices: dict[str, str] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of the files with a line like a known notice, or a header or text like a standard one.

    Titles and SPDX lines count only word for word, as a short name is soon like another.
    Given ``notices`` take the place of all known ones, and only lines are compared with them. The most similar
    notice counts, ties going to the first identifier in the alphabet.
    """
    lines = F.split(F.lower("text"), r"\R")
    kinds = [(lines, notice_weights(list((notices or NOTICES).items())))]
    if not notices:
        kinds.append((passages(F.lower("text")), notice_weights(standard_texts(), least=0.0)))

    def hopeful(parts: Column, kind: int, weights: list) -> Column:
        some = F.filter(parts, lambda part: can_match(_words(part), weights, similarity))
        some = F.transform(some, lambda part: F.struct(F.lit(kind).alias("kind"), part.alias("text")))
        telling = F.split(F.lit(" ".join(telling_words(weights, similarity))), " ")
        return F.when(F.arrays_overlap(_words(F.lower("text")), telling), some).otherwise(F.array().cast("array<struct<kind: int, text: string>>"))

    rows, others, found = [], [], []
    for kind, (parts, (weights, other_idf)) in enumerate(kinds):
        rows += [(kind, *row) for row in weights]
        others.append(F.lit(other_idf))
        found.append(hopeful(parts, kind, weights))
    known = files.sparkSession.createDataFrame(rows, "kind int, word string, notice int, licence string, weight double, idf double")
    parts = files.where("path IS NOT NULL AND text IS NOT NULL").select("path", F.explode_outer(F.concat(*found)).alias("part"))
    part = ["path", "kind", "part"]
    parts = parts.select("path", "part.kind", F.xxhash64("part.text").alias("part"), F.explode(_words(F.col("part.text"))).alias("word"))
    words, _ = stage(parts.groupBy(*part, "word").count(), "notices")
    idf = known.select("kind", "word", "idf").distinct()
    squares = (F.col("count") * F.coalesce("idf", F.element_at(F.array(*others), F.col("kind") + 1))) ** 2
    lengths = words.join(F.broadcast(idf), ["kind", "word"], "left").groupBy(*part).agg(F.sqrt(F.sum(squares)).alias("length"))
    shared = (words.join(F.broadcast(known), ["kind", "word"]).groupBy(*part, "notice", "licence")
              .agg(F.sum(F.col("count") * F.col("idf") * F.col("weight")).alias("shared")))
    alike = shared.join(lengths, part).withColumn("similarity", F.least(F.lit(1.0), F.round(F.col("shared") / F.col("length"), 9)))
    alike = alike.select("path", "licence", "similarity")
    if not notices:
        titles = {" ".join(re.findall(r"[^\W_]+", title.lower())): name for name, title in title_lines()}
        titles = files.sparkSession.createDataFrame(list(titles.items()), "title string, licence string")
        short = F.filter(lines, lambda line: F.length(line).between(1, 200))
        named = files.select("path", F.explode_outer(F.transform(short, lambda line: F.array_join(_words(line), " "))).alias("title"))
        alike = alike.union(named.where("path IS NOT NULL").join(F.broadcast(titles), "title").select("path", "licence", F.lit(1.0)))
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "licence"))
    return (alike.where(F.col("similarity") >= similarity).groupBy("path").agg(best.alias("best"))
            .select("path", F.col("best.licence").alias("licence"), (-F.col("best.s")).alias("similarity")))


def file_licences(files: DataFrame, notices: dict[str, str] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``licence``, ``licence_origin`` and ``licence_from`` to every row of ``files``.

    ``files`` has ``path``, with ``/`` between directories, and ``text``. The
    origin is ``notice`` for a file's own notice and ``directory`` for one
    inherited from the licence file ``licence_from`` in the nearest directory;
    without either all three are NULL. Of several licence files in one
    directory the most similar to its notice counts, then the first by name. A
    NULL or empty text has no notice but inherits; a NULL path has no licence.
    Rows that repeat a path share the notices of all of them. Existing columns
    of the added names are replaced.
    """
    files = files.drop("licence", "licence_origin", "licence_from")
    own, _ = stage(own_licences(files, notices, similarity), "licences")
    directory = F.regexp_extract("path", r"(?s)^(.*/)?[^/]*$", 1)
    first = F.min(F.struct((-F.col("similarity")).alias("s"), "path", "licence"))
    licensed = (own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(directory.alias("above")).agg(first.alias("f"))
                .select("above", F.col("f.path").alias("from"), F.col("f.licence").alias("inherited")))
    # every directory with itself and all directories above it, as "", "a/", "a/b/"
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.when(n > 0, "/").otherwise("")))
    directories = files.where("path IS NOT NULL").select(directory.alias("directory")).distinct()
    nearest = (directories.select("directory", F.explode(above).alias("above")).join(licensed, "above")
               .groupBy("directory").agg(F.max_by(F.struct("from", "inherited"), F.length("above")).alias("near")))
    own = own.select(F.col("path").alias("own_path"), F.col("licence").alias("own_licence"))
    # the rows as given are kept apart, so that their columns may have any names
    rows = files.select(F.struct("*").alias("file"), F.col("path").alias("file_path"), directory.alias("file_directory"))
    joined = (rows.join(own, F.col("file_path") == F.col("own_path"), "left")
              .join(nearest, F.col("file_directory") == F.col("directory"), "left"))
    return joined.select(
        "file.*", F.coalesce("own_licence", "near.inherited").alias("licence"),
        F.when(F.col("own_licence").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").alias("licence_origin"),
        F.when(F.col("own_licence").isNotNull(), F.col("file_path")).otherwise(F.col("near.from")).alias("licence_from"))
