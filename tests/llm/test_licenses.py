"""Licences of real texts and wrapped file headers."""

from __future__ import annotations

import textwrap

from tally.llm import licenses

GPL_2_HEADER = """\
/*
 * reader.c - reads tables
 *
 * Copyright (C) 2001 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <http://www.gnu.org/licenses/>.
 */
int main(void) { return 0; }
"""


def test_full_texts_and_wrapped_headers_name_their_licence(spark):
    full = {file.stem: file.read_text("utf-8") for file in licenses.FULL_TEXTS.glob("*.txt")}
    assert {"GPL-2.0", "LGPL-2.1", "GFDL-1.3", "MPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"} <= full.keys()
    files = [(f"{name}/COPYING", "Copyright (c) 2020 A. Writer\n\n" + "\n\n".join(
        textwrap.fill(part, 60) for part in text.split("\n\n"))) for name, text in full.items()]
    expected = {f"{name}/COPYING": name for name in full}
    mit = "".join(f"# {line}\n" for part in full["MIT"].split("\n\n") for line in [*textwrap.wrap(part, 70), ""])
    headers = {"GPL-2.0": GPL_2_HEADER, "LGPL-2.1": GPL_2_HEADER.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"),
               "GPL-3.0": GPL_2_HEADER.replace("version 2", "version 3").replace(" * ", "").replace(" *\n", "\n"),
               "MIT": f"#!/bin/sh\n{mit}\necho\n"}
    files += [(f"src/{name}.c", text) for name, text in headers.items()]
    expected |= {f"src/{name}.c": name for name in headers}
    files.append(("own/LICENSE", "All rights reserved. The license of this software is granted to the buyer\n"
                                 "alone, who may not copy, modify or distribute the software or any part of it."))
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {**expected, "own/LICENSE": None}
