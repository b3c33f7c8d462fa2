"""Licences of files: tags, and TF-IDF cosine of headers and licence texts to known ones,
then inheritance by folder."""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.common import free_name, keep

# Customary notices by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_GNU = (("AGPL-3.0", "Affero General", "3", "19 November 2007 Copyright (C) 2007"),
        ("GPL-1.0", "General", "1", "February 1989 Copyright (C) 1989"),
        ("GPL-2.0", "General", "2", "June 1991 Copyright (C) 1989, 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007 Copyright (C) 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991 Copyright (C) 1991"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007 Copyright (C) 2007"))
_CC = (("CC-BY-4.0", "Attribution"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
       ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
       ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
       ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"))
# Short licences, the headers of source files, and how the long licences open.
PASSAGES = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
     this file except in compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
     TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """ 3. Neither the name of the copyright holder nor the names of its
     contributors may be used to endorse or promote products derived from this software without
     specific prior written permission."""),
    ("CC0-1.0", """The laws of most jurisdictions throughout the world automatically confer exclusive
     Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to deal in the Software without
     restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions: The above copyright notice
     and this permission notice shall be included in all copies or substantial portions of the
     Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License,
     v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each
     individual or legal entity that creates, contributes to the creation of, or owns Covered
     Software."""),
    *((name, f"""free software: you can redistribute it and/or modify it under the terms of the GNU
       {title} Public License as published by the Free Software Foundation, either version {version}
       of the License, or (at your option) any later version.""") for name, title, version, _ in _GNU),
    *((name, f"GNU {title} Public License Version {version}, {date} Free Software Foundation")
      for name, title, version, date in _GNU),
    *((name, f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by
       the terms and conditions of this Creative Commons {title} 4.0 International Public License""")
      for name, title in _CC),
)
RUN = 6  # words; enough to tie the name of a GNU licence to what follows it
# Every passage has one of these words.
MAYBE_PASSAGE = "(?i)licen[cs]e|permission|redistribution|jurisdictions"
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
# Groups repeat possessively, which keeps long runs off the regex engine's stack.
TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*+)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*+"


def terms(text: str) -> list[str]:
    return sorted(set(re.findall(TERM, text.lower())))


def line_terms(line: str | Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(f"({TERM})")))


def term_weights(files: DataFrame, known: set[str]) -> tuple[dict[str, float], float]:
    """How much each known term weighs, and what a term of a single file would.

    Terms weigh log(1 + N / n), n of the N files holding the term.  Whole texts of all
    files are counted; only a row per known term is gathered.
    """
    held = F.array_intersect(line_terms("text"), F.array(*map(F.lit, sorted(known))))
    counts = {r["term"]: r["count"] for r in files.select(F.explode(held).alias("term"))
              .groupBy("term").count().collect()}
    n = max(1, files.count())
    return {t: math.log(1 + n / counts.get(t, 1)) for t in sorted(known)}, math.log(1 + n)


def length(of: str, weights: Column, single: float) -> Column:
    """Length of the TF-IDF vector of the terms in column ``of``."""
    return F.sqrt(F.aggregate(of, F.lit(0.0), lambda s, t: s + F.pow(
        F.coalesce(F.try_element_at(weights, t), F.lit(single)), 2)))


def licensed_lines(files: DataFrame, statements, weight: dict[str, float], single: float,
                   least: float) -> DataFrame:
    """(path, line, license, score) for lines at least ``least`` like a statement.

    A word that no statement has weighs like one of a single file.
    """
    known = sorted({t for _, text in statements for t in terms(text)})
    lines = F.explode(F.split(F.coalesce("text", F.lit("")), "\n"))
    norms = {text: sum(weight[t] ** 2 for t in terms(text)) ** 0.5 for _, text in statements}
    # A line without any of a statement's heaviest terms can't reach ``least``:
    # the others together are too light.
    needed = set()
    for _, text in statements:
        light = 0.0
        for t in sorted(terms(text), key=lambda t: (weight[t], t)):
            light += weight[t] ** 2
            if light ** 0.5 >= least * norms[text]:
                needed.add(t)
    candidate = F.col("line").rlike(rf"(?i)\b({'|'.join(sorted(map(re.escape, needed)))})\b")
    weights = F.create_map(*[F.lit(x) for t in known for x in (t, weight[t])])
    found = files.select("path", lines.alias("line")).where(candidate) \
        .withColumn("terms", line_terms("line"))
    norm = length("terms", weights, single)

    def cosine(text: str) -> Column:
        shared = F.array_intersect("terms", F.array(*map(F.lit, terms(text))))
        dot = F.aggregate(shared, F.lit(0.0), lambda s, t: s + F.pow(F.try_element_at(weights, t), 2))
        return dot / (norm * F.lit(norms[text]))

    best = F.array_max(F.array(*[F.struct(cosine(text).alias("score"), F.lit(name).alias("license"))
                                 for name, text in statements]))
    return found.withColumn("best", best).where(F.col("best.score") >= least) \
        .select("path", "line", "best.license", "best.score")


def licensed_passages(files: DataFrame, weight: dict[str, float], single: float,
                      least: float) -> DataFrame:
    """(path, shared, license, score) for files that hold a known passage, however its
    lines are broken or marked as comments and whatever stands around it.

    Six-word runs that a text shares with a passage tell where it would stand.  The
    words there, as many as the passage has, are compared with it: ``score`` is the
    cosine of their TF-IDF vectors, at least ``least``, and ``shared`` the weight they
    have in common, times the cosine.
    """
    known = []
    for i, (name, text) in enumerate(PASSAGES):
        words = re.findall(TERM, text.lower())
        known.append({"id": i, "license": name, "size": len(words), "terms": terms(text),
                      "norm": sum(weight[t] ** 2 for t in terms(text)) ** 0.5,
                      "runs": [{"run": " ".join(words[k:k + RUN]), "at": k}
                               for k in range(len(words) - RUN + 1)]})
    table = files.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(known)), (
        "array<struct<id: int, license: string, size: int, terms: array<string>, norm: double, "
        "runs: array<struct<run: string, at: int>>>>"))))
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"({TERM})"))
    texts = files.where(F.col("text").rlike(MAYBE_PASSAGE)).select(
        "path", F.xxhash64("text").alias("digest"), words.alias("words"))
    run = F.transform("words", lambda w, i: F.array_join(F.slice("words", i + 1, RUN), " "))
    starts = (texts.select("digest", F.posexplode(run).alias("pos", "run"))
              .join(F.broadcast(table.select("id", F.inline("runs"))), "run")
              .groupBy("digest", "id", (F.col("pos") - F.col("at")).alias("start")).count()
              .groupBy("digest", "id").agg(F.max_by("start", F.struct("count", "start")).alias("start")))
    weights = F.create_map(*[F.lit(x) for item in weight.items() for x in item])
    there = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("size"))
    found = (texts.join(keep(starts, "licence-places"), "digest")
             .join(F.broadcast(table.drop("runs")), "id").withColumn("there", F.array_distinct(there)))
    dot = F.aggregate(F.array_intersect("there", "terms"), F.lit(0.0),
                      lambda s, t: s + F.pow(F.try_element_at(weights, t), 2))
    return (found.withColumn("dot", dot)
            .withColumn("score", F.col("dot") / (length("there", weights, single) * F.col("norm")))
            .where(F.col("score") >= least)
            .select("path", (F.col("dot") * F.col("score")).alias("shared"), "license", "score"))


def tagged(files: DataFrame) -> DataFrame:
    """(path, license) for files with an SPDX tag, versions without "only" or "or later"."""
    return files.where(F.col("text").rlike(TAG)).select("path", F.regexp_replace(
        F.regexp_extract("text", TAG, 1), "-only|-or-later", "").alias("license"))


def folder(path: str) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def licenses(files: DataFrame, statements=STATEMENTS, least: float = 0.8) -> DataFrame:
    """Add ``license``, ``score`` and ``origin`` to every file (path, text); text goes.

    A file that states a licence has that one (origin "header").  An SPDX tag counts
    before a customary passage, of which the one with most in common counts, and that
    before a single line; of several lines the closest to its statement counts, ties by
    the later name.  Other files take the licence that a licence file states in the nearest folder above
    them or their own (origin "folder").  The rest, and files without a path,
    have nulls.  Null texts state nothing; repeated paths share what any of them states.
    """
    columns = ["path", "shared", "score", "license"]
    weight, single = term_weights(files, {t for _, text in (*statements, *PASSAGES) for t in terms(text)})
    found = licensed_lines(files, statements, weight, single, least) \
        .withColumn("shared", F.lit(0.0)).select(columns) \
        .union(licensed_passages(files, weight, single, least).select(columns)) \
        .union(tagged(files).select("path", F.lit(float("inf")), F.lit(1.0), "license"))
    stated = keep(found.groupBy("path").agg(
        F.max(F.struct("shared", "score", "license")).alias("own")), "stated-licenses")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    roots = stated.where(name.rlike(LICENCE_FILE)).groupBy(folder("path").alias("above")).agg(
        F.max("own").alias("inherited"))
    # Folders, not files, look up their ancestors.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = (files.where("path is not null").select(folder("path").alias("folder")).distinct()
               .select("folder", F.inline(above)).join(roots, "above").groupBy("folder")
               .agg(F.max_by("inherited", "depth").alias("inherited")))
    files = files.drop("text", "license", "score", "origin")
    place, own, inherited = (free_name(files, n) for n in ("folder", "own", "inherited"))
    from_folder = F.col(own).isNull() & F.col(inherited).isNotNull()
    license = F.coalesce(own, inherited)
    return (files.withColumn(place, folder("path")).join(stated.toDF("path", own), "path", "left")
            .join(keep(folders, "folder-licenses").toDF(place, inherited), place, "left")
            .withColumns({"license": license["license"], "score": license["score"],
                          "origin": F.when(from_folder, "folder").when(license.isNotNull(), "header")})
            .drop(place, own, inherited))
