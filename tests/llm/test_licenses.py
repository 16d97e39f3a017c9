"""License statements and inheritance. All files are made up for the test."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

from cartlens.llm.licenses import FULL_TEXTS, TEMPLATES, scan_licenses, stated_licenses, template_weights


def test_own_and_inherited_licenses(spark):
    long = "word " * 50_000
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/c/x.txt", f"{long}\n{long}"),
        (3, "a/b/LICENSE.txt", "intro\nReleased under the MIT License."),
        (4, "a/y.txt", "text\n# Licensed under CC BY-NC 4.0.\nmore"),
        (5, "a/z.txt", "no licence is given for driving"),
        (6, "d/e.txt", "Released under the MIT License."),
        (7, "d/f.txt", ""),
        (8, "root.txt", None),
        (9, None, "text"),
        (10, "ab/x.txt", "text"),
        (5, "a/z.txt", "no licence is given for driving"),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "doc_id long, path string, text string, license string")
    found = scan_licenses(table).collect()
    assert len(found) == len(files)
    assert {r.doc_id: (r.license, r.origin, r.license_dir) for r in found} == {
        1: ("Apache-2.0", "file", None), 2: ("MIT", "directory", "a/b"), 3: ("MIT", "file", None),
        4: ("CC-BY-NC-4.0", "file", None), 5: ("Apache-2.0", "directory", "a"), 6: ("MIT", "file", None),
        7: (None, None, None), 8: (None, None, None), 9: (None, None, None), 10: (None, None, None),
    }
    assert scan_licenses(table.limit(0)).count() == 0


GNU_HEADER = """\
 * Copyright (C) 2019 Some Author
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""


def test_wrapped_headers_and_whole_license_files(spark):
    texts = dict(FULL_TEXTS)
    code = "\n".join(f"int value_{i} = compute(other, {i});" for i in range(3000))
    prose = "some words of a story " * 2000
    cases = [(name, text) for name, text in FULL_TEXTS]
    cases += [(name, " ".join(text.split())) for name, text in FULL_TEXTS]
    cases += [(f"GPL-{v}.0", f"/*\n{GNU_HEADER.format(v)} */\n{code}") for v in (2, 3)]
    cases += [("MIT", "".join(f"# {line}\n" for line in texts["MIT"].splitlines()) + code)]
    cases += [("MIT", f"{prose} Released under the MIT License. {prose}"), ("GPL-2.0", f"{prose}\n{texts['GPL-2.0']}\n{prose}")]
    cases += [(None, f"{prose} He lost his driving license. {prose}")]
    files = spark.createDataFrame([(i, f"{i}/COPYING", text) for i, (_, text) in enumerate(cases)], "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in scan_licenses(files).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_a_license_word_in_every_line_of_a_large_file(spark):
    """A made-up package lock file of 2 MB ends in time, and the statement in it is found."""
    entry = '"node_modules/pkg-{0}": {{ "version": "1.{0}.2", "license": "MIT", "resolved": "https://registry.example/pkg-{0}.tgz" }},\n'
    lock = "".join(map(entry.format, range(18_000)))
    files = spark.createDataFrame([(1, lock), (2, f"{lock}# Licensed under the Apache License, Version 2.0\n{lock[:1000]}")], "file long, text string")
    started = time.monotonic()
    found = {r.file: r.license for r in stated_licenses(files).collect()}
    assert found.get(2) == "Apache-2.0" and time.monotonic() - started < 120


def test_scores_of_single_lines_match_direct_cosines(spark):
    lines = [text for _, text in TEMPLATES[:12]] + [
        "released under license", "the GNU General Public License", "MIT License", "license plate", "Licensed under CC BY", "GNU License, version 3 of the work",
    ]
    short = TEMPLATES[:12]
    weights, idf, unknown = template_weights(short)
    vectors = {}
    for i, name, term, weight in weights:
        vectors.setdefault((i, name), {})[term] = weight
    files = spark.createDataFrame(list(enumerate(lines)), "file long, text string")
    found = {r.file: (r.license, r.score) for r in stated_licenses(files, short, 0.5, []).collect()}
    for i, line in enumerate(lines):
        counts = Counter(re.findall(r"[a-z]+|\d+(?:\.\d+)?", line.lower()))
        length = math.sqrt(sum((n * idf.get(t, unknown)) ** 2 for t, n in counts.items()))
        best = max(sum(n * idf.get(t, 0) * v.get(t, 0) for t, n in counts.items()) / length for v in vectors.values())
        assert (i in found) == (best >= 0.5) and (i not in found or found[i][1] >= round(best, 6))
