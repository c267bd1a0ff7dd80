"""Licence scan: notices matched to templates by TF-IDF, then inherited down the directory tree.

Every file's lines and paragraphs are compared with licence templates by the
cosine of sparse TF-IDF vectors. Files without a notice of their own take the
licence of the nearest directory above them that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.store import stored, text_or_empty
from beatline.operators.joins import sized_broadcast

#: Licence name and a notice that grants it.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Words that tell the members of a licence family apart: a notice must have the same of them as its template.
DECIDING = {"lesser": r"\blesser\b|\blgpl", "affero": r"\baffero\b|\bagpl", "no commerce": r"\bnon-?commercial|\bby-nc\b",
            "share alike": r"\bshare-?alike|\bby(-nc)?-sa\b", "no changes": r"\bno-?deriv|\bby(-nc)?-nd\b"}

#: Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^notice"

#: Those among them that hold a licence even if no template matches; program files do not.
HOLDS_LICENCE = (r"(?i)^((un)?licen[sc]es?|copying)(?![a-z])(?!.*\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|py|rb"
                 r"|rs|sh|sql|swift|ts|tsx|xml|ya?ml)$)")

_TERM = re.compile(r"[a-z0-9]+")


def terms(text: str) -> Counter:
    """How often each word of ASCII letters and digits occurs, in lower case."""
    return Counter(_TERM.findall(text.lower()))


def deciding(notice: str) -> frozenset[str]:
    """Which of the words that tell related licences apart a notice has."""
    return frozenset(name for name, words in DECIDING.items() if re.search(words, notice, re.IGNORECASE))


class Matcher:
    """Cosine of passages to the templates under given inverse document frequencies."""

    def __init__(self, idf: dict[str, float], rare: float, least: float,
                 templates: list[tuple[str, str]] | None = None) -> None:
        """``rare`` is the weight of words that no template has."""
        self.idf, self.rare, self.least = idf, rare, least
        self.templates = []
        anchors = set()
        for name, notice in templates or TEMPLATES:
            vector = {t: n * idf[t] for t, n in terms(notice).items()}
            norm = math.sqrt(sum(w * w for w in vector.values()))
            version = re.search(r"-(\d+)\.\d+$", name)
            self.templates.append((name, {t: w / norm for t, w in vector.items()}, deciding(notice),
                                   version[1] if version else None))
            # A passage that lacks all anchors can't reach the least cosine with what is left.
            left = 1.0
            for t, w in sorted(self.templates[-1][1].items(), key=lambda x: (-x[1], x[0])):
                if left < least * least:
                    break
                anchors.add(t)
                left -= w * w
        self.anchor = re.compile(rf"(?<![a-z0-9])(?:{'|'.join(sorted(anchors))})(?![a-z0-9])", re.IGNORECASE | re.ASCII)

    def cosine(self, passage: str) -> tuple[float, str]:
        """The best cosine to a template and the template's licence.

        Templates whose version or deciding words the passage lacks don't count.
        """
        vector = {t: n * self.idf.get(t, self.rare) for t, n in terms(passage).items()}
        norm = math.sqrt(sum(w * w for w in vector.values())) or 1.0
        words = deciding(passage)
        return max(((sum(w * vector.get(t, 0.0) for t, w in template.items()) / norm, name)
                    for name, template, needed, version in self.templates
                    if needed == words and (version is None or version in vector)), default=(0.0, ""))

    def match(self, text: str) -> tuple[float, str] | None:
        """The best match among the lines and paragraphs of a text, or None below the least cosine."""
        best, line_end, block_end = (0.0, ""), -1, -1
        for hit in self.anchor.finditer(text):
            if hit.start() > line_end:
                line_end = text.find("\n", hit.start()) % (len(text) + 1)
                best = max(best, self.cosine(text[text.rfind("\n", 0, hit.start()) + 1:line_end]))
            if hit.start() > block_end:
                block_end = text.find("\n\n", hit.start()) % (len(text) + 1)
                start = text.rfind("\n\n", 0, hit.start()) + 1
                best = max(best, self.cosine(text[start:block_end]))
        return best if best[0] >= self.least else None


def document_frequencies(files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequencies over all files of the templates' words, and of a word no file has."""
    vocabulary = sorted({t for _, notice in TEMPLATES for t in terms(notice)})
    words = F.array_intersect(F.split(F.lower("text"), "[^a-z0-9]+"), F.array(*map(F.lit, vocabulary)))
    counts = {r["term"]: r["n"] for r in files.select(F.explode(words).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = files.count()
    return ({t: 1 + math.log((1 + total) / (1 + counts.get(t, 0))) for t in vocabulary}, 1 + math.log(1 + total))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "(?s)/?[^/]*$", "")


def scan(files: DataFrame, least: float = 0.7) -> DataFrame:
    """(doc_id, path, licence, found, cosine) per row of ``files`` (doc_id, path, text).

    ``found`` is "own" for a file with a matching notice, "inherited" where the
    nearest licence file above decides, and null without either. Of several
    licence files in a directory the best match speaks for it; if none matches,
    the licence below is unknown, so null, whatever lies further up. Null texts
    count as empty, files without a path inherit nothing. Other columns are
    not read; an empty table gives no rows.
    """
    texts = files.select("doc_id", "path", text_or_empty())
    matcher = Matcher(*document_frequencies(texts), least)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [matcher.match(t) or (None, None) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "path": batch["path"],
                                "own": pd.Series([f[1] for f in found], dtype=object),
                                "cosine": pd.Series([f[0] for f in found], dtype=float)})

    own = stored(texts.mapInPandas(run, "doc_id long, path string, own string, cosine double")
                 .withColumn("directory", _directory(F.col("path"))), "licence-notices")
    name = F.regexp_replace("path", "(?s)^.*/", "")
    speaks = own.where(F.col("own").isNotNull() & name.rlike(LICENCE_FILE) | name.rlike(HOLDS_LICENCE))
    licensed = speaks.groupBy(F.col("directory").alias("above")).agg(F.max_by("own", F.struct("cosine", "own")).alias("licence"))

    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))
    nearest = (own.where("directory is not null").select("directory").distinct()
               .select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(sized_broadcast(licensed), "above")
               .groupBy(F.col("directory").alias("_directory"))
               .agg(F.max_by("licence", F.length("above")).alias("inherited")))
    return (own.join(sized_broadcast(nearest), F.col("directory") == F.col("_directory"), "left")
            .select("doc_id", "path", F.coalesce("own", "inherited").alias("licence"),
                    F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("found"),
                    "cosine"))
