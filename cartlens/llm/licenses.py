"""License scans: license statements in files, and licenses inherited from the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.workspace import checkpoint_root

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} License as published by "
    "the Free Software Foundation; either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
    "or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} License for more details."
)
#: Statements by which authors put a work under a license, with its SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("GPL-3.0", _GNU_HEADER.format("General Public", "3")),
    ("GPL-2.0", _GNU_HEADER.format("General Public", "2")),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public", "3")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public", "2.1")),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
#: Full texts by SPDX identifier; the short ones also stand at the head of source files.
FULL_TEXTS = [(p.stem, p.read_text()) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
HEADER_TERMS = 400
#: Words of which every license statement has one.
MARKS = r"(?i)licen[cs]e|permission is hereby granted|public license|redistribution and use|creative commons"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([-.][^/]*)?$"
TERM = r"[a-z]+|\d+(?:\.\d+)?"
#: Terms by which passages of a text are laid on templates.
ANCHORS = ["license", "licence", "licensed", "licenced", "permission", "redistribution"]
#: Long texts are searched for passages in pieces of so many terms.
PIECE = 1024


def template_weights(
    templates: Sequence[tuple[str, str]],
) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """(template, license, term, weight) rows of unit length, the idf of each term, and that of terms in no template."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    documents = Counter(term for c in counts for term in c)
    idf = {term: 1 + math.log((1 + len(templates)) / (1 + n)) for term, n in documents.items()}
    rows = []
    for i, ((name, _), terms) in enumerate(zip(templates, counts)):
        length = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        rows += [(i, name, t, n * idf[t] / length) for t, n in terms.items()]
    return rows, idf, 1 + math.log(1 + len(templates))


def passage_shapes(templates: Sequence[tuple[str, str]], threshold: float) -> list[tuple[str, int, int, list[str], int]]:
    """(anchor, terms before it, terms in all, distinct terms, how many a passage must share) of the templates.

    The anchor is the first in each. A cosine is at most the length of the
    template's vector over the shared terms, so a passage with fewer of them
    than the heaviest that reach ``threshold`` can't match.
    """
    weights = defaultdict(list)
    for i, _, term, weight in template_weights(templates)[0]:
        weights[i].append((weight**2, term))
    shapes = []
    for i, (_, text) in enumerate(templates):
        terms = re.findall(TERM, text.lower())
        at = next((i for i, t in enumerate(terms) if t in ANCHORS), None)
        if at is not None:
            heaviest = accumulate(w for w, _ in sorted(weights[i], reverse=True))
            need = 1 + sum(total < threshold**2 for total in heaviest)
            shapes.append((terms[at], at, len(terms), sorted(t for _, t in weights[i]), need))
    return shapes


def _passages(marked: DataFrame, shapes: Sequence[tuple[str, int, int, list[str], int]]) -> DataFrame:
    """(file, terms) of the stretches that have an anchor where a template has it, however the lines are broken."""
    reach = max((length for _, _, length, *_ in shapes), default=0)

    def piece(start: Column) -> Column:
        skip = F.least(start, F.lit(reach))
        return F.struct(F.slice("terms", start - skip + 1, skip + PIECE + reach).alias("terms"), skip.alias("skip"))

    pieces = marked.select("file", F.explode(F.transform(F.sequence(F.lit(0), F.size("terms"), F.lit(PIECE)), piece)).alias("p"))
    terms, skip = F.col("p.terms"), F.col("p.skip")
    places = F.filter(
        F.transform(terms, lambda t, i: F.struct(F.regexp_replace(t, "^licence", "license").alias("term"), i.alias("at"))),
        lambda p: p["term"].isin(ANCHORS) & (p["at"] >= skip) & (p["at"] < skip + PIECE),
    )
    anchored = pieces.where(F.arrays_overlap(terms, F.array(*map(F.lit, ANCHORS)))).select("file", terms.alias("terms"), F.explode(places).alias("a"))

    def cut(anchor: str, before: int, length: int, known: list[str], need: int) -> Column:
        at = F.col("a.at")
        passage = F.slice("terms", F.greatest(at - before, F.lit(0)) + 1, F.least(at, F.lit(before)) + length - before)
        shared = F.size(F.array_intersect(passage, F.array(*map(F.lit, known))))
        return F.when((F.col("a.term") == anchor) & (shared >= need), passage)

    return anchored.select("file", F.explode(F.array_compact(F.array(*[cut(*shape) for shape in shapes]))).alias("terms"))


def _best_scores(units: DataFrame, templates: Sequence[tuple[str, str]], threshold: float) -> DataFrame:
    """(file, license, score) of the pairs of ``units`` (file, unit, terms) and templates that reach ``threshold``."""
    weights, idf, unknown = template_weights(templates)
    spark = units.sparkSession
    terms = spark.createDataFrame([(*r, idf[r[2]]) for r in weights], "template int, license string, term string, weight double, idf double")
    known = spark.createDataFrame(list(idf.items()), "term string, idf double")
    # The filter is the one that the join with the templates adds. With it, both uses share one count of the terms.
    counted = (
        units.select("file", "unit", F.explode("terms").alias("term")).where("term is not null")
        .groupBy("file", "unit", "term").agg(F.count(F.lit(1)).alias("n"))
    )
    # Both lists are as long as the templates, so they can be broadcast.
    norms = (
        counted.join(F.broadcast(known), "term", "left").groupBy("file", "unit")
        .agg(F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(unknown)), F.lit(2)))).alias("norm"))
    )
    return (
        counted.join(F.broadcast(terms), "term").groupBy("file", "unit", "template", "license")
        .agg(F.sum(F.col("n") * F.col("idf") * F.col("weight")).alias("dot"))
        .join(norms, ["file", "unit"]).withColumn("score", F.round(F.col("dot") / F.col("norm"), 6))
        .where(F.col("score") >= threshold).select("file", "license", "score")
    )


def stated_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.5,
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
) -> DataFrame:
    """(file, license, score) for the files of ``files`` (file, text) that state a license.

    Texts are compared by the cosine of their TF-IDF vectors, as a join on
    terms with the list of template terms: the whole text with the full license
    texts, and every line with a license word and every passage around one with
    the statements and the short license texts. Passages are as long as the
    template and do not depend on line breaks. Repeated rows of a file change no
    cosine. A file's license is that of its
    best match, if this reaches ``threshold``; ties go to the name that sorts
    first.
    """
    short = [*templates, *(t for t in full_texts if len(re.findall(TERM, t[1].lower())) <= HEADER_TERMS)]
    terms = F.regexp_extract_all(F.lower("text"), F.lit(f"({TERM})"))
    marked = files.where(F.col("text").rlike(MARKS)).select("file", "text", terms.alias("terms"))
    lines = F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(MARKS)),
        lambda line: F.regexp_extract_all(F.lower(line), F.lit(f"({TERM})")),
    )
    parts = marked.select("file", F.explode(lines).alias("terms"))
    if shapes := passage_shapes(short, threshold):
        parts = parts.unionByName(_passages(marked, shapes))
    # Equal parts of a file share a unit. All their terms then count as often as there are copies, which no cosine notices.
    units = parts.select("file", F.xxhash64("terms").alias("unit"), "terms")
    whole = marked.select("file", F.lit(0).cast("long").alias("unit"), "terms")
    best = F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("best")
    return (
        _best_scores(units, short, threshold).unionByName(_best_scores(whole, full_texts, threshold)).groupBy("file").agg(best)
        .select("file", F.col("best.license").alias("license"), (-F.col("best.minus")).alias("score"))
    )


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.5) -> DataFrame:
    """(doc_id, path, license, score, origin, license_dir) for every row of ``files`` (doc_id, path, text).

    ``origin`` is ``file`` for a license that the file states itself,
    ``directory`` for one taken from the license file in the nearest directory
    above, and null without a license. Where a directory has several license
    files the one that sorts first counts. Null texts state nothing; a null
    path has no directory; rows that repeat a path are scanned as one file and
    keep their rows.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    keyed = files.select("doc_id", "path", "text", F.xxhash64("path", "text").alias("file"))
    checkpoint_root(files.sparkSession)
    stated = stated_licenses(keyed.select("file", "text"), templates, threshold).checkpoint()
    rows = keyed.select("doc_id", "path", "file", folder.alias("folder")).join(stated, "file", "left")
    licensed = (
        rows.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILE))
        .groupBy(F.col("folder").alias("license_dir")).agg(F.min_by("license", "path").alias("inherited"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        keyed.select(folder.alias("folder")).distinct().where("folder is not null").withColumn("license_dir", F.explode(F.array_distinct(above)))
        .join(licensed, "license_dir")
        .groupBy("folder").agg(F.max_by(F.struct("license_dir", "inherited"), F.length("license_dir")).alias("nearest"))
    )
    own = F.col("license").isNotNull()
    return rows.join(nearest, "folder", "left").select(
        "doc_id", "path",
        F.coalesce("license", "nearest.inherited").alias("license"),
        "score",
        F.when(own, "file").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
        F.when(~own, F.col("nearest.license_dir")).alias("license_dir"),
    )
