"""Licences of files: by their own headers, or by the nearest licence file above them.

A file that speaks of rights is compared with licence templates as sparse
TF-IDF vectors: first the whole file and the comment it starts with, with full
licence texts and standard headers, then that comment and every line that
speaks of rights, with short notices.  SPDX tags and licence titles are read
as they stand.  A file without a licence of its own takes that of the closest
directory, its own or an ancestor, that holds a licence file.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COSINE = 0.75

# Notices that name a licence, by its short name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under Creative Commons CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
    "proprietary": "All rights reserved.",
}

# What files under a licence say at their top, where it is longer than a notice.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *[(f"{short}-{version}.0", f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
        General Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License for more
        details. You should have received a copy of the GNU {name} General Public License along with this program. If not, see
        http://www.gnu.org/licenses/.""") for short, name, version in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser", 3))],
]

# Lines that say nothing but a licence's name.
TITLES = {
    "apache license version 2.0": "Apache-2.0",
    "attribution 4.0 international": "CC-BY-4.0",
    "attribution noncommercial 4.0 international": "CC-BY-NC-4.0",
    "bsd 2 clause license": "BSD-2-Clause",
    "bsd 3 clause license": "BSD-3-Clause",
    "creative commons attribution 4.0 international public license": "CC-BY-4.0",
    "creative commons attribution noncommercial 4.0 international public license": "CC-BY-NC-4.0",
    "isc license": "ISC",
    "mit license": "MIT",
    "mozilla public license version 2.0": "MPL-2.0",
    "the mit license": "MIT",
    "the mit license mit": "MIT",
}

SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+-]*\)*)*)")
GNU_CHOICE = re.compile(r"(GPL-[0-9.]+)(?:-only|-or-later|\+)")
# The comments that a file starts with.
OPENING = re.compile(r"""(?s)(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:\#|//|--|;|%)[^\n]*+))++""")
# Whose the rights are says nothing about the licence.
HOLDER = re.compile(r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|[0-9]{4}|by\b)|\(c\)|©|all rights reserved).*$")

SPEAKS_OF_RIGHTS = re.compile(r"licen[cs]|copyright|rights reserved|public domain", re.I)
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


class Templates:
    """TF-IDF vectors of (name, text) pairs; a licence can have several."""

    def __init__(self, texts: Iterable[tuple[str, str]]):
        texts = list(texts)
        terms = [(name, Counter(TERM.findall(text.lower()))) for name, text in texts]
        spread = Counter(term for _, counts in terms for term in counts)
        self.weight = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in spread.items()}
        self.unknown = math.log(1 + len(texts)) + 1
        self.vectors = [(name, self.vector(counts)) for name, counts in terms]

    def vector(self, counts: Counter) -> dict[str, float]:
        values = {term: n * self.weight.get(term, self.unknown) for term, n in counts.items()}
        norm = math.sqrt(sum(value * value for value in values.values())) or 1.0
        return {term: value / norm for term, value in values.items()}

    def best(self, text: str) -> tuple[float, str | None]:
        """The closest template's cosine and name; ties go to the name that sorts first."""
        own = self.vector(Counter(TERM.findall(text.lower())))
        scores = [(-sum(own.get(term, 0.0) * value for term, value in vector.items()), name) for name, vector in self.vectors]
        cosine, name = min(scores, default=(0.0, None))
        return -cosine, name


def licence_texts() -> list[tuple[str, str]]:
    """The full licence texts that come with this package, by short name."""
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
            for file in sorted((package_files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)]


def named(line: str) -> str | None:
    """The licence that an SPDX tag or a title names."""
    if tag := SPDX_TAG.search(line):
        return GNU_CHOICE.sub(r"\1", " ".join(tag[1].split()))
    return TITLES.get(" ".join(TERM.findall(line.lower()))) if len(line) < 200 else None


def own_licence(text: Column, templates: dict[str, str] = TEMPLATES) -> Column:
    """The licence that a text is or names, with its cosine; null below ``LEAST_COSINE``.

    The whole text counts before the comment it starts with, and that before single lines.
    """
    notices = Templates(templates.items())
    whole = Templates((name, HOLDER.sub("", text)) for name, text in [*licence_texts(), *HEADERS])

    def read(text: str | None) -> dict | None:
        if not text or not SPEAKS_OF_RIGHTS.search(text):
            return None
        opening = OPENING.match(text)
        opening = HOLDER.sub("", opening[0]) if opening else ""
        lines = {line for line in text.split("\n") if SPEAKS_OF_RIGHTS.search(line)}
        for found in (
                lambda: [whole.best(HOLDER.sub("", text))],
                lambda: [whole.best(opening)],
                lambda: [(1.0, name) for line in lines if (name := named(line))],
                lambda: [notices.best(line) for line in (opening, *lines)]):
            cosine, name = max(found(), key=lambda one: (one[0], one[1] or ""), default=(0.0, None))
            if cosine >= LEAST_COSINE:
                return {"licence": name, "cosine": cosine}
        return None

    @F.arrow_udf("licence string, cosine double")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("licence", pa.string()), ("cosine", pa.float64())])
        for texts in batches:
            yield pa.array([read(text.as_py()) or {"licence": None, "cosine": None} for text in texts], kind)

    return scan(text)


def directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def licences(files: DataFrame) -> DataFrame:
    """Add licence, cosine and licensed_by to ``files(path, text)``; the text is dropped.

    ``licensed_by`` is the file's own path or the directory whose licence file
    covers it.  If a directory has several licence files, the closest match
    counts, then the name that sorts first.  A null path inherits nothing.
    """
    own = files.withColumn("own", own_licence(F.col("text"))).withColumn("directory", directory(F.col("path"))).drop("text")
    covering = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE) & F.col("own.licence").isNotNull()) \
        .groupBy(F.col("directory").alias("above")).agg(F.min(F.struct(-F.col("own.cosine"), F.col("own.licence").alias("licence")))["licence"].alias("given"))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = own.where("directory IS NOT NULL").select("directory").distinct() \
        .withColumn("above", F.explode(F.array_distinct(ancestors))).join(covering, "above") \
        .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("from"))
    return own.join(inherited, "directory", "left").select(
        *[F.col(name) for name in files.columns if name != "text"],
        F.coalesce("own.licence", "from.given").alias("licence"), F.col("own.cosine").alias("cosine"),
        F.when(F.col("own.licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("licensed_by"))
