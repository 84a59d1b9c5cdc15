"""The licence of each file, from its own notice or the nearest directory's.

Notices and licence files are compared with templates by the cosine of their
term weights (damped term frequency times inverse frequency among the
templates). Templates are full licence texts, standard file headers and short
notices. Terms are pairs of neighbouring words, which set texts in the same
legal language apart. A file without a notice of its own takes the licence of
the nearest directory above it that holds a licence file. All steps are joins
and aggregates.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored

MIN_SIMILARITY = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
# A line or file without any of these words grants nothing.
NAMES_LICENSE = r"(?i)licen[cs]e|copyright|permission|redistribution|public domain"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
# A paragraph ends at a line without letters or digits; comment marks may stand there.
PARAGRAPH_END = r"\n[^A-Za-z0-9\n]*\n"
BLOCK_COMMENT = r'(?s)\A(?:(?:#!|<\?)[^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|""".*?""")'
COMMENT_LINE = r"(?i)^\s*($|#|//|/?\*|;|--|%|dnl\b|rem\b)"

# Names in short notices, by SPDX identifier.
NAMES = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Unlicense", "Unlicense"),
    ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "BSD License"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    *((f"{short}-{version}", f"GNU {name} Public License{mark}{shown}")
      for short, name, version in (
          ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
          ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"))
      for mark, shown in ((" v", version), (" v", version.removesuffix(".0")), (", version ", version.removesuffix(".0")))),
)
GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
    "any later version.",
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details. "
    "You should have received a copy of the GNU {name} Public License along with this program")
# Every version has every ending, so that only the version tells them apart.
GNU_ENDINGS = (
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    "; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA.",
    ". If not, see <https://www.gnu.org/licenses/>.")
GNU_VERSIONS = (
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))

# Short notices, titles, opening or granting sentences and file headers, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 Terms and conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met. Licensed under the BSD License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted. ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *((short, form.format(name)) for short, name in NAMES for form in (
        "Licensed under the {}.", "This project is licensed under the {} - see the LICENSE file for details.")),
    *((short, text.format(name=name, version=version)) for short, name, version in GNU_VERSIONS
      for text in (GNU_HEADER[0], *("".join(GNU_HEADER) + ending for ending in GNU_ENDINGS))),
)
FULL_TEXTS = Path(__file__).with_name("license_texts")  # a file for each identifier


def templates() -> list[tuple[str, str]]:
    """Identifier and text of every template."""
    return [*TEMPLATES, *((file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt")))]


def _terms(text: str) -> Column:
    words = F.expr(f"regexp_extract_all(lower({text}), r'{WORD}', 0)")
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def _frequency() -> Column:
    return (1 + F.log(F.count("*"))).alias("tf")


def _template_weights(spark) -> tuple[DataFrame, DataFrame, int]:
    """``term, idf``, then ``term, template, license, weight`` with unit-length templates, and their number."""
    texts = templates()
    terms = (spark.createDataFrame([(i, *x) for i, x in enumerate(texts)], "template int, license string, text string")
             .select("template", "license", F.explode(_terms("text")).alias("term"))
             .groupBy("template", "license", "term").agg(_frequency()))
    idf = terms.groupBy("term").agg((F.log((1 + len(texts)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return idf, weighted.join(length, "template").select(
        "term", "template", "license", (F.col("weight") / F.col("length")).alias("weight")), len(texts)


def best_template(units: DataFrame) -> DataFrame:
    """``path, license, similarity`` of each path's best unit, from ``path, unit, text``.

    The template tables are constants of this package, so they are broadcast.
    """
    idf, weights, number = _template_weights(units.sparkSession)
    unseen = F.log(F.lit(1.0 + number)) + 1
    terms = (units.select("path", "unit", F.explode(_terms("text")).alias("term"))
             .groupBy("path", "unit", "term").agg(_frequency())
             .join(F.broadcast(idf), "term", "left")
             .withColumn("own", F.col("tf") * F.coalesce("idf", unseen)))
    length = terms.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"))
    dots = (terms.join(F.broadcast(weights), "term").groupBy("path", "unit", "template", "license")
            .agg(F.sum(F.col("own") * F.col("weight")).alias("dot")))
    best = F.max(F.struct((F.col("dot") / F.col("length")).alias("similarity"), "license")).alias("best")
    return (dots.join(length, ["path", "unit"]).groupBy("path").agg(best).select("path", "best.*")
            .filter(F.col("similarity") >= MIN_SIMILARITY))


def _opening_comment(text: str) -> Column:
    """The comment that a file begins with: a block, or all lines up to the first without a comment mark."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False)
    marked = F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n")
    block = F.regexp_extract(text, BLOCK_COMMENT, 1)
    return F.when(block != "", block).otherwise(marked)


def notices(files: DataFrame) -> DataFrame:
    """``path, unit, text``: what may be a notice in each of ``path, text``.

    These are single lines, paragraphs, the opening comment and, of licence
    files, the whole text.
    """
    named = files.filter(F.col("text").rlike(NAMES_LICENSE))
    lines = named.select("path", F.posexplode(F.split("text", "\n")).alias("unit", "text"))
    longer = F.concat(F.array(F.when(F.col("path").rlike(LICENSE_FILE), F.col("text")), _opening_comment("text")),
                      F.split("text", PARAGRAPH_END))
    wrapped = (named.select("path", F.posexplode(longer).alias("unit", "text"))
               .filter(F.trim("text", F.lit(" \t\r\n")).contains("\n")).withColumn("unit", -1 - F.col("unit")))
    return lines.union(wrapped).filter(F.col("text").rlike(NAMES_LICENSE))


def file_licenses(files: DataFrame) -> DataFrame:
    """One row per path of ``path, text``: its licence and where that comes from.

    ``basis`` is ``own`` for a file's notice or a licence file's text,
    ``inherited`` for that of directory ``inherited_from``, and null with the
    licence if there is none. Rows that repeat a path count as one file. Null
    paths are left out; null texts have no notice.
    """
    files = files.select("path", "text").filter("path is not null")
    is_license_file = F.col("path").rlike(LICENSE_FILE)
    own = stored(best_template(stored(notices(files), "notices")), "own-licenses")

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.filter(is_license_file).groupBy(directory.alias("directory"))
               .agg(F.max(F.struct("similarity", "license"))["license"].alias("granted")))
    paths = files.select("path").distinct()
    above = paths.select("path", F.explode(F.expr(
        r"transform(sequence(0, size(split(path, '/')) - 1), n -> array_join(slice(split(path, '/'), 1, n), '/'))"
    )).alias("directory"))
    nearest = (above.join(granted, "directory").groupBy("path")
               .agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "granted")).alias("nearest")))
    inherited = F.col("license").isNull() & F.col("nearest").isNotNull()
    return paths.join(own, "path", "left").join(nearest, "path", "left").select(
        "path", F.coalesce("license", "nearest.granted").alias("license"),
        F.when(F.col("license").isNotNull(), "own").when(inherited, "inherited").alias("basis"), "similarity",
        F.when(inherited, F.col("nearest.directory")).alias("inherited_from"))
