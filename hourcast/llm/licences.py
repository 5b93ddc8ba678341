"""Which licence covers a file: its own notice, or that of the nearest directory above it.

Lines and blocks of a file (text between blank lines, such as a wrapped header or a paragraph of a
licence file) and known notices are compared as sparse TF-IDF vectors by their cosine. A file
without a notice of its own inherits the licence declared by the licence file (``LICENSE``,
``COPYING``, ...) of its directory or of the nearest ancestor that has one.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.texts import settled

#: One-line notices, standard file headers, and titles and telling paragraphs of licence texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Use of this source code is governed by the BSD 2-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: Every licence above can also be declared by its identifier.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]
LINE_END = r"(?>\r\n|\r|\n)"
#: Blank lines, and those with only comment marks or rules.
BLOCK_END = LINE_END + r"[^\p{L}\p{N}]*" + LINE_END
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
TERM = r"[\p{L}\p{N}]+(\.[0-9]+)*"
#: Known notices are broadcast, so their number is bounded.
MAX_NOTICES = 10_000


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def notices_frame(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"at most {MAX_NOTICES} notices")
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("notice")) for name, text in notices])
    return spark.range(1).select(F.inline(rows))


def weighted_notices(notices: DataFrame) -> DataFrame:
    """``licence``, ``notice``, ``term``, ``weight`` (frequency times rarity among the notices) and ``norm``."""
    each = Window.partitionBy("licence", "notice")
    counted = notices.select("licence", "notice", F.explode(terms(F.col("notice"))).alias("term")).groupBy(
        "licence", "notice", "term").agg(F.count(F.lit(1)).alias("times"))
    total = notices.agg(F.count(F.lit(1)).alias("total"))
    rarity = counted.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(F.broadcast(total), F.lit(True)).select(
        "term", (F.log((F.col("total") + 1) / F.col("df")) + 0.1).alias("idf"))
    return (counted.join(rarity, "term").withColumn("weight", F.col("times") * F.col("idf"))
            .withColumn("norm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(each))))


def telling_terms(weighted: DataFrame, similarity: float) -> list[str]:
    """Terms of which a line must have one to be as similar as asked to any notice.

    Of every notice the heaviest terms are taken until the rest alone cannot reach the cosine.
    Terms of a single character come last, because ordinary lines are full of them.
    """
    rest = Window.partitionBy("licence", "notice").orderBy(
        F.length("term") == 1, F.desc("weight"), "term").rowsBetween(0, Window.unboundedFollowing)
    left = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(rest)) / F.col("norm")
    return sorted(r[0] for r in weighted.withColumn("_left", left).filter(F.col("_left") >= similarity)
                  .select("term").distinct().collect())


def within_reach(found: Column, idf: dict[str, float], unknown: float, similarity: float) -> Column:
    """False for lines whose words that no notice has keep them below ``similarity`` to every notice.

    Even a notice made of all the other words would be no more similar than their share of the length.
    """
    vocabulary = F.array(*map(F.lit, idf))
    rarity = F.map_from_arrays(vocabulary, F.array(*map(F.lit, idf.values())))

    def reaches(line: Column) -> Column:
        shared = F.aggregate(F.array_intersect(line, vocabulary), F.lit(0.0), lambda total, t: total + F.pow(
            F.size(F.filter(line, lambda word: word == t)) * rarity[t], F.lit(2.0)))
        apart = F.size(F.array_except(line, vocabulary)) * unknown ** 2
        # The slack keeps rounding from turning away a line right at the limit.
        return shared * (1 - similarity ** 2 + 1e-6) >= apart * (similarity ** 2 - 1e-6)
    # As the one item of an array the words are extracted once, not at every mention.
    return F.exists(F.array(found), reaches)


def covers_a_notice(found: Column, weighted: DataFrame, idf: dict[str, float], similarity: float) -> Column:
    """False for lines that lack too many terms of every notice.

    The cosine to a notice is at most the part of its length that lies in terms of the line.
    """
    notices: dict[tuple[str, str], list[dict]] = {}
    for r in weighted.collect():
        notices.setdefault((r["licence"], r["notice"]), []).append({"term": r["term"], "share": (r["weight"] / r["norm"]) ** 2})
    known = F.from_json(F.lit(json.dumps(list(notices.values()))), "array<array<struct<term:string,share:double>>>")

    def covers(line: Column) -> Column:
        return F.exists(known, lambda notice: F.aggregate(notice, F.lit(0.0), lambda total, n: total + F.when(
            F.array_contains(line, n["term"]), n["share"]).otherwise(0.0)) >= similarity ** 2 - 1e-6)
    return F.exists(F.array(F.array_intersect(found, F.array(*map(F.lit, idf)))), covers)


def file_notices(files: DataFrame, notices: list[tuple[str, str]] | None = None, similarity: float = 0.8,
                 path: str = "path", text: str = "text") -> DataFrame:
    """``path``, ``licence`` and ``score`` of the files with a notice: their most similar line or block.

    Ties go to lines before blocks, to the earlier one, then to the smaller identifier. Files that share a path are read as one.
    """
    weighted = weighted_notices(notices_frame(files.sparkSession, notices or NOTICES))
    telling = telling_terms(weighted, similarity)
    pattern = r"(?<![\p{L}\p{N}])(" + "|".join(map(re.escape, telling)) + r")(?![\p{L}\p{N}])"
    # Most files have no telling term at all and are never split into lines.
    blocks = F.filter(F.split(text, BLOCK_END), lambda block: F.trim(block).rlike(LINE_END))
    lines = (files.filter(F.lower(text).rlike(pattern))
             .select(F.col(path).alias("path"), F.posexplode(F.concat(F.split(text, LINE_END), blocks)).alias("line", "content"))
             .withColumn("content", F.lower("content")).filter(F.col("content").rlike(pattern)))
    # A word that no notice has is as rare as can be.
    unknown = math.log(len(notices or NOTICES) + 1.0) + 0.1
    idf = weighted.groupBy("term").agg(F.max(F.col("weight") / F.col("times")).alias("idf"))
    found = terms(F.col("content"))
    rarity = dict(idf.collect())
    lines = lines.filter(covers_a_notice(found, weighted, rarity, similarity)).filter(
        within_reach(found, rarity, unknown, similarity))
    # Written once: the few lines left are read for their lengths and for their products.
    counted = settled(lines.select("path", "line", F.explode(found).alias("term"))
                      .groupBy("path", "line", "term").agg(F.count(F.lit(1)).alias("n")))
    valued = counted.join(F.broadcast(idf), "term", "left").withColumn(
        "value", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    norms = valued.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    products = (valued.join(F.broadcast(weighted.select("licence", "notice", "term", "weight", "norm")), "term")
                .groupBy("path", "line", "licence", "notice")
                .agg((F.sum(F.col("value") * F.col("weight")) / F.first("norm")).alias("product")))
    scored = products.join(norms, ["path", "line"]).withColumn(
        "score", F.least(F.lit(1.0), F.round(F.col("product") / F.col("length"), 9))).filter(F.col("score") >= similarity)
    best = F.min_by(F.struct("licence", "score"), F.struct(-F.col("score"), "line", "licence"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.score")


def ancestors(path: Column) -> Column:
    """(directory, depth) of every directory above ``path``, the root ``''`` included."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda d: F.struct(
        F.array_join(F.slice(parts, F.lit(1), d), "/").alias("directory"), d.alias("depth")))


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] | None = None, similarity: float = 0.8,
                  path: str = "path", text: str = "text") -> DataFrame:
    """All rows of ``files`` with ``licence``, ``score`` and ``declared_by``: the file's own path, or
    that of the licence file it inherits from. All three are NULL where nothing applies, as for a
    NULL path. Existing columns with these names are replaced.
    """
    own = settled(file_notices(files, notices, similarity, path, text))
    name = F.substring_index("path", "/", -1)
    declared = own.filter(name.rlike(LICENCE_FILE)).withColumn(
        "directory", F.regexp_replace("path", r"/?[^/]*$", "")).groupBy("directory").agg(
        F.min_by(F.struct(F.col("licence"), F.col("score"), F.col("path").alias("declared_by")), "path").alias("above"))
    # Directories, not files, look upwards, so a directory with many files asks once.
    directories = files.select(F.regexp_replace(path, r"/?[^/]*$", "").alias("own")).filter("own is not null").distinct()
    nearest = (directories.select("own", F.inline(ancestors(F.concat("own", F.lit("/")))))
               .join(declared, "directory").groupBy("own").agg(F.max_by("above", "depth").alias("above")))
    new = {"licence", "score", "declared_by"}
    rest = [F.col(f"f.`{c}`") for c in files.columns if c not in new]
    mine = F.struct(F.col("o.licence"), F.col("o.score"), F.col("o.path").alias("declared_by"))
    return (files.alias("f").join(own.alias("o"), F.col(f"f.`{path}`") == F.col("o.path"), "left")
            .join(nearest.alias("n"), F.regexp_replace(F.col(f"f.`{path}`"), r"/?[^/]*$", "") == F.col("n.own"), "left")
            .withColumn("_found", F.when(F.col("o.path").isNotNull(), mine).otherwise(F.col("n.above")))
            .select(*rest, "_found.licence", "_found.score", "_found.declared_by"))
