"""Licence scan: TF-IDF cosine of notices to licence templates, and licence files that hold for their folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of common licences, by SPDX identifier.
NOTICES = {
    "0BSD": ["Licensed under the BSD Zero Clause License"],
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause New or Revised License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "EPL-2.0": ["Made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "ISC": ["Released under the ISC License"],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3"],
    "MIT": ["Released under the MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "The Unlicense"],
}

# Headers, bodies and openings as the licences' own texts have them, by SPDX identifier.
_COPY = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
          "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. ")
_BSD_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED.")
_GNU = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007 Copyright (C) 2007"),
    "GPL-1.0": ("General", "1", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": ("General", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007 Copyright (C) 2007"),
}
_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution", "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives", "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives", "CC-BY-SA-4.0": "Attribution-ShareAlike",
}
PASSAGES = {
    "0BSD": [f"{_COPY}. {_AS_IS}"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION 1. Definitions."],
    "BSD-2-Clause": [_BSD + _BSD_AS_IS],
    "BSD-3-Clause": [_BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission. " + _BSD_AS_IS],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"],
    "CC0-1.0": ["The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
                "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
                "authorship and/or a database (each, a \"Work\")."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
        "(\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE"],
    "ISC": [f"{_COPY}, provided that the above copyright notice and this permission notice appear in all copies. {_AS_IS}"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software."],
    "Unlicense": ["This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"],
} | {
    name: [f"free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
           f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
           f"GNU {kind} Public License Version {version}, {dates} Free Software Foundation, Inc. Everyone is permitted to copy and "
           "distribute verbatim copies of this license document, but changing it is not allowed."]
    for name, (kind, version, dates) in _GNU.items()
} | {
    name: [f"Creative Commons {kind} 4.0 International Public License By exercising the Licensed Rights (defined below), You accept "
           f"and agree to be bound by the terms and conditions of this Creative Commons {kind} 4.0 International Public License"]
    for name, kind in _CREATIVE_COMMONS.items()
}

# Templates of so many words are passages: they are looked for by their first words, wherever lines break.
PASSAGE_WORDS = 20
OPENING_WORDS = 4

# A line with one of these words is a notice and is compared with the templates.
NOTICE_WORDS = r"(?i)licen[cs]e|spdx|public domain"
UNNAMED = "\x00"               # begins the names of files without a path
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.-][^/]*)?$"


def templates(spark: SparkSession, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per notice or passage: ``licence`` and ``notice``, with the SPDX tag line of each licence."""
    notices = notices or {name: NOTICES.get(name, []) + PASSAGES.get(name, []) for name in NOTICES | PASSAGES}
    rows = [(name, notice) for name, texts in notices.items() for notice in [*texts, f"SPDX-License-Identifier: {name}"]]
    return spark.createDataFrame(rows, "licence string, notice string")


def notice_words(text: Column) -> Column:
    """Lower-cased words and version numbers; both spellings of licence are one word."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), "licence", "license"),
                                F.lit(r"([\p{L}\p{N}]+(?:\.\p{N}+)*)"), F.lit(1))


def _passages(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path`` and ``line``: the words of each text from where a long template's opening stands, as many as the template has."""
    wanted = [r["words"] for r in known.select(notice_words(F.col("notice")).alias("words"))
              .where(F.size("words") >= PASSAGE_WORDS).distinct().collect()]
    if not wanted:
        return files.select("path", F.col("text").alias("line")).limit(0)
    openings = sorted({tuple(words[:OPENING_WORDS]) for words in wanted})
    anywhere = "|".join(r"[^\p{L}\p{N}]+".join(map(re.escape, words)) for words in openings).replace("license", "licen[cs]e")
    # A look-ahead finds passages that overlap as well.
    patterns = sorted({rf"(?<!\S)(?=({re.escape(' '.join(words[:OPENING_WORDS]))}(?!\S)(?: \S++){{0,{len(words) - OPENING_WORDS}}}+))"
                       for words in wanted})
    found = F.flatten(F.array(*(F.regexp_extract_all("words", F.lit(p), F.lit(1)) for p in patterns)))
    return (files.where(F.col("text").rlike(rf"(?i)\b(?:{anywhere})"))
            .select("path", F.array_join(notice_words(F.col("text")), " ").alias("words"))
            .select("path", F.explode(F.array_distinct(found)).alias("line")))


def _weights(notices: DataFrame, key: str, idf: DataFrame, unknown: Column) -> DataFrame:
    """``key``, ``word`` and ``weight``: TF-IDF scaled to unit length."""
    words = (notices.select(key, F.explode(notice_words(F.col(key))).alias("word")).groupBy(key, "word").count()
             .join(F.broadcast(idf), "word", "left")
             .select(key, "word", (F.col("count") * F.coalesce("idf", unknown)).alias("weight")))
    norms = words.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return words.join(norms, key).select(key, "word", (F.col("weight") / F.col("norm")).alias("weight"))


def scan_licences(files: DataFrame, known: DataFrame | None = None, *, id_col: str = "doc_id", path_col: str = "path",
                  text_col: str = "text", least_similarity: float = 0.7) -> DataFrame:
    """The licence of each file: its own notice's, else that of the nearest folder above with a licence file.

    Returns ``doc_id``, ``path``, ``licence``, ``similarity`` (of the notice it rests on),
    ``origin`` (``notice``, ``folder`` or null) and ``licence_path`` (the licence file that
    holds for a folder). Every line of a whole text that mentions a licence, and every passage that
    begins like a licence's header, body or opening, is compared with the templates by TF-IDF
    cosine; the most similar one counts, ties going to the licence first in the alphabet. A licence file is one named like LICENSE or COPYING whose own text has a notice.

    Equal lines are compared once, and folders rather than files look for their ancestors. Rows
    that repeat a path are one file. A file without a path has its own notice's licence or none;
    null and empty texts have no notice. ``known`` (``licence``, ``notice``) replaces the built-in templates.
    """
    known = known if known is not None else templates(files.sparkSession)
    # Files without a path are known by their text, as their notices depend on it alone.
    unnamed = F.concat(F.lit(UNNAMED), F.coalesce(F.sha1(files[text_col].cast("binary")), F.lit("")))
    files = files.select(files[id_col].alias("doc_id"), F.when(files[path_col].isNull(), unnamed).otherwise(files[path_col]).alias("path"),
                         files[text_col].alias("text"))
    n = known.select("notice").distinct().count()
    idf = (known.select("notice").distinct().select("notice", F.explode(F.array_distinct(notice_words(F.col("notice"))))
                                                    .alias("word"))
           .groupBy("word").agg(F.log(F.lit(1.0 + n) / F.count("*")).alias("idf")))
    unknown = F.log(F.lit(1.0 + n))

    lines = (files.where(F.col("text").rlike(NOTICE_WORDS))
             .select("path", F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(F.col("line").rlike(NOTICE_WORDS))
             .select("path", F.trim("line").alias("line")).union(_passages(files, known)))
    wanted = (_weights(known, "notice", idf, unknown).join(F.broadcast(known), "notice")
              .select("licence", "notice", "word", F.col("weight").alias("wanted")))
    # The templates are a fixed short list.
    scored = (_weights(lines.select("line").distinct(), "line", idf, unknown).join(F.broadcast(wanted), "word")
              .groupBy("line", "licence", "notice").agg(F.sum(F.col("weight") * F.col("wanted")).alias("similarity"))
              .groupBy("line", "licence").agg(F.least(F.lit(1.0), F.max(F.round("similarity", 9))).alias("similarity"))
              .where(F.col("similarity") >= least_similarity)
              .groupBy("line").agg(F.min(F.struct(-F.col("similarity"), "licence")).alias("best")))
    own = (lines.join(scored, "line").groupBy("path").agg(F.min("best").alias("best"))
           .select("path", F.col("best.licence").alias("own"), (-F.col("best.col1")).alias("own_similarity")))

    named = ~F.startswith("path", F.lit(UNNAMED))
    folder = F.when(named, F.regexp_replace("path", r"/?[^/]*$", ""))
    holding = (own.where(F.col("path").rlike(LICENCE_FILE))
               .groupBy(folder.alias("above")).agg(F.min(F.struct("path", "own", "own_similarity")).alias("holds")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    folders = (files.select(folder.alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(holding, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "holds")).alias("nearest")).select("folder", "nearest.holds"))

    found = (files.select("doc_id", "path", folder.alias("folder")).join(own, "path", "left").join(folders, "folder", "left"))
    mine = F.col("own").isNotNull()
    return found.select(
        "doc_id", F.when(named, F.col("path")).alias("path"), F.coalesce("own", "holds.own").alias("licence"),
        F.coalesce("own_similarity", "holds.own_similarity").alias("similarity"),
        F.when(mine, "notice").when(F.col("holds").isNotNull(), "folder").alias("origin"),
        F.when(~mine, F.col("holds.path")).alias("licence_path"))
