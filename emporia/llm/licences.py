"""Which licence applies to each file of a tree of source files.

Every line, sentence and paragraph of a file that speaks of licensing, and a
licence file as a whole, is compared with the notices, file headers and texts of
known licences by TF-IDF cosine.  An SPDX tag states the licence outright.  A
file without a notice of its own takes the licence of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.streaming.work import checkpoint_root

THRESHOLD = 0.6
# A word is common if more than one in so many sentences uses it.
COMMON = 1000
BROADCAST_LICENCE_FILES = 200_000

# Sentences that also stand in or above the texts of other licences; they count only without a better notice.
RESERVED = "All rights reserved"
REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
                  " following conditions are met")

# Sentences by which licences announce themselves, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004"),
    "MIT": (
        "Released under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", REDISTRIBUTION),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission"),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal",),
    "Proprietary": (RESERVED,),
}


def _gnu(licence: str, version: str, date: str) -> tuple[str, ...]:
    """The title of a GNU licence, and the header it asks for: its first paragraph, and all of it."""
    grant = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {licence} as published"
             f" by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    return f"{licence} Version {version}, {date}", grant, (
        f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
        f" warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {licence} for more details. You should have"
        f" received a copy of the {licence} along with this program. If not, see <https://www.gnu.org/licenses/>.")


_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
           " License. You may obtain a copy of the License at")
# Titles of licence texts, and the headers that licences ask for in each file.
HEADERS = {
    "Apache-2.0": (_APACHE, f"{_APACHE} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
                   ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR'
                   " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions"
                   " and limitations under the License."),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
            ' files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,'
            " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
            " Software is furnished to do so, subject to the following conditions:",),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
                " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License",),
}
# Whole licences.
TEXTS = {text.name.removesuffix(".txt"): text.read_text(encoding="utf-8")
         for text in resources("emporia.llm").joinpath("licence_texts").iterdir() if text.name.endswith(".txt")}
TEMPLATES = {licence: (*NOTICES.get(licence, ()), *HEADERS.get(licence, ()), *([TEXTS[licence]] if licence in TEXTS else []))
             for licence in sorted({*NOTICES, *HEADERS, *TEXTS})}

# A passage without any of these words is no notice.
KEY_WORDS = r"(?i)licen[cs]e|permission|redistribution|rights|public domain|copyright"
LINE_OR_SENTENCE_END = r"\n|(?<=[.;!?])\s+"
SENTENCE_END = r"(?<=[.!?])\s+"
# Lines without letters and digits, such as " *", part the paragraphs of a comment.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
# Who holds the copyright, and since when, says nothing about the licence; nor do words that open a comment.
NO_NOTICE = (r"(?im)^[^\p{L}\p{N}\n]*(?:(?:dnl|rem)\b|copyright[ \t]+(?:\(c\)|\u00a9|[\[<{]?(?:\d{4}|year|yyyy)).*$)")
_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"


def _words(text):
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def score_notices(sentences: DataFrame, notices: dict[str, tuple[str, ...]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The best licence for each distinct passage (column ``sentence``) that reaches ``threshold``.

    Words are weighted by how few distinct passages and notices use them.
    Returns id (the passage's MD5), licence, score and weak (whether the notice may stand above other licences too);
    of equal scores the first identifier wins.
    """
    spark = sentences.sparkSession
    checkpoint_root(spark)
    known = spark.createDataFrame([(licence, text in (RESERVED, REDISTRIBUTION), text) for licence, texts in notices.items() for text in texts],
                                  "licence string, weak boolean, text string").withColumn("notice", F.md5("text"))
    of_notices = known.select("licence", "weak", "notice", F.explode(_words(F.regexp_replace("text", NO_NOTICE, ""))).alias("word")).groupBy(
        "licence", "weak", "notice", "word").agg(F.count("*").alias("tf")).checkpoint()
    distinct = sentences.select(F.md5("sentence").alias("id"), "sentence").dropDuplicates(["id"])
    # The words are counted once; all that follows joins the counts.
    of_sentences = distinct.select("id", F.explode(_words("sentence")).alias("word")).groupBy(
        "id", "word").agg(F.count("*").alias("tf")).checkpoint()

    total = of_sentences.select("id").distinct().count() + known.count()
    uses = of_sentences.select("word").union(of_notices.select("word")).groupBy("word").agg(F.count("*").alias("uses")).select(
        "word", (F.col("uses") * COMMON > total).alias("common"), F.log(F.lit(total + 1.0) / F.col("uses")).alias("idf"))
    in_notices = F.broadcast(of_notices.select("word").distinct().withColumn("known", F.lit(True)))
    uses = uses.join(in_notices, "word", "left").checkpoint()
    # Words that many sentences share are few and go to every task; the others meet their weights in a shuffle.
    frequent = F.col("common") | F.col("known").isNotNull()
    shared, others = uses.where(frequent).select("word", "idf"), uses.where(~frequent).select("word", "idf")

    weighted = of_notices.join(F.broadcast(shared), "word").withColumn("w", F.col("tf") * F.col("idf"))
    lengths = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    weighted = weighted.join(F.broadcast(lengths), "notice").select(
        "licence", "weak", "notice", "word", (F.col("w") / F.col("length")).alias("notice_w"))

    own = of_sentences.join(F.broadcast(shared), "word").withColumn("w", F.col("tf") * F.col("idf"))
    rest = of_sentences.join(F.broadcast(shared), "word", "left_anti").join(others, "word").withColumn("w", F.col("tf") * F.col("idf"))
    norms = own.select("id", "w").union(rest.select("id", "w")).groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = own.join(F.broadcast(weighted), "word").groupBy("id", "licence", "weak", "notice").agg(
        F.sum(F.col("w") * F.col("notice_w")).alias("dot"))
    scored = dots.join(norms, "id").select("id", "licence", "weak", (F.col("dot") / F.col("length")).alias("score"))
    best = scored.where(F.col("score") >= threshold).groupBy("id").agg(
        F.min(F.struct((-F.round("score", 9)).alias("minus"), "weak", "licence")).alias("best"))
    return best.select("id", "best.licence", (-F.col("best.minus")).alias("score"), "best.weak")


def _passages(path, text):
    """What can hold a notice: single lines, sentences and paragraphs over wrapped lines, and a licence file as a whole."""
    plain = F.regexp_replace(text, NO_NOTICE, "")
    paragraphs = F.split(plain, PARAGRAPH_END)
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILES), F.array(plain)).otherwise(F.array().cast("array<string>"))
    pieces = F.concat(F.split(text, LINE_OR_SENTENCE_END), F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END))),
                      paragraphs, whole)
    return F.array_distinct(F.filter(pieces, lambda s: s.rlike(KEY_WORDS)))


def file_licences(files: DataFrame, notices: dict[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The licence of each file, and where it comes from.

    ``files`` has path (parts joined by "/") and text; other columns are ignored.
    Returns one row per distinct path: path, licence, score, origin ("notice" of
    the file itself, "directory", or null without a licence) and licence_file
    (the one that a directory's licence comes from).  A file's first SPDX tag
    counts, with score 1, or else the notice with the best score; sentences that
    stand in several licences, and "All rights reserved", count only without
    another notice.  Null texts hold no notice; rows without a path are left out.
    """
    files = files.where("path is not null")
    speaking = files.where(F.col("text").rlike(KEY_WORDS))
    checkpoint_root(files.sparkSession)
    sentences = speaking.select("path", F.explode(_passages("path", F.col("text"))).alias("sentence")).checkpoint()
    scores = score_notices(sentences, notices, threshold)
    found = sentences.select("path", F.md5("sentence").alias("id")).distinct().join(scores, "id").select(
        "path", F.when(F.col("weak"), 2).otherwise(1).alias("rank"), (-F.col("score")).alias("minus"), "licence")
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(GPL-[0-9.]*[0-9])(?:-only|-or-later|\+)", "$1")
    tagged = speaking.select("path", F.lit(0).alias("rank"), F.lit(-1.0).alias("minus"), tag.alias("licence")).where("licence != ''")
    own = found.union(tagged).groupBy("path").agg(F.min(F.struct("rank", "minus", "licence")).alias("own"))
    parts = F.split("path", "/")
    placed = files.select("path").distinct().join(own, "path", "left").select(
        "path", "own.licence", (-F.col("own.minus")).alias("score"),
        F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("directory"), F.element_at(parts, -1).alias("name")).checkpoint()

    given = placed.where(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILES)).groupBy("directory").agg(
        F.min(F.struct("path", "licence", "score")).alias("given")).checkpoint()
    # Each directory asks once for all of its files.
    steps = F.split("directory", "/")
    above = placed.select("directory").distinct().select(
        "directory", F.explode(F.concat(F.array(F.lit("")), F.transform(
            F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))).alias("ancestor"))
    # All directories ask for the topmost ones; while licence files are few, no such request has to be shuffled.
    asked = given.withColumnRenamed("directory", "ancestor")
    nearest = above.join(F.broadcast(asked) if given.count() <= BROADCAST_LICENCE_FILES else asked, "ancestor").groupBy("directory").agg(
        F.max_by("given", F.length("ancestor")).alias("given"))
    joined = placed.join(nearest, "directory", "left")
    has_own = F.col("licence").isNotNull()
    return joined.select(
        "path", F.coalesce("licence", "given.licence").alias("licence"), F.coalesce("score", "given.score").alias("score"),
        F.when(has_own, "notice").when(F.col("given").isNotNull(), "directory").alias("origin"),
        F.when(~has_own, F.col("given.path")).alias("licence_file"))
