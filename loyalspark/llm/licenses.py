"""Finding licence notices in documents.

Each line of a text, and each paragraph of several lines, is normalised to
lower-case words and compared with licence templates by the Dice coefficient
of their sets of word pairs. A template can reach the wanted similarity only
if the two sets are of similar size, so sizes are compared first and few
pairs of sets are intersected. Within longer lines, runs of words as long as a
template are compared with it. Everything is built-in column functions over
one scan; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalspark.llm.words import word_hashes

MIN_SIMILARITY = 0.8

# Usual wordings of licence notices: (licence, text).
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("All-rights-reserved", "All rights reserved."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    # Headings of full texts.
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _pairs(hashes: Column) -> Column:
    """The pairs of neighbouring words, each as one number."""
    return F.slice(F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1))),
                   1, F.greatest(F.size(hashes) - 1, F.lit(0)))


def _within(row: Column, known: list[tuple[str, list[int]]], min_similarity: float) -> Column:
    """Matches of templates with runs of pairs in ``row``; of those that overlap, the most similar."""
    every = sorted({p for _, pairs in known for p in pairs})
    starts = F.filter(F.transform(row, lambda x, i: F.when(x.isin(every), i)), lambda i: i.isNotNull())

    def runs(at, name, pairs):
        def match(i):
            run = F.array_distinct(F.slice(row, i + 1, len(pairs)))
            return F.struct((F.size(F.array_intersect(run, F.lit(pairs))) * 2.0 / (F.size(run) + len(pairs))).alias("similarity"),
                            F.lit(name).alias("license"), F.lit(len(pairs)).alias("n"), i.alias("at"))
        return F.filter(F.transform(at, match), lambda m: m["similarity"] >= min_similarity)

    def best(found):
        return F.filter(found, lambda m: ~F.exists(found, lambda o: (o > m) & (o["at"] < m["at"] + m["n"])
                                                   & (m["at"] < o["at"] + o["n"])))

    # Arrays of one keep their values from being computed again for each use.
    found = F.flatten(F.transform(F.array(starts), lambda at: F.when(
        F.size(at) >= min(len(pairs) for _, pairs in known) * min_similarity / (2 - min_similarity),
        F.concat(*[runs(at, name, pairs) for name, pairs in known]))))
    return F.flatten(F.transform(F.array(found), best))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each line or paragraph that reaches ``min_similarity`` with
    a template, and for each notice within a longer line: ``doc_id``, ``unit`` (line number from 0; paragraphs count on
    from the last line), ``license`` of the best match, ``similarity`` and the
    ``notice``, the line or paragraph as written.

    Of templates that are equally similar the last by name is reported.
    NULL and empty texts, or no templates, give no rows; repeated rows of ``docs`` give
    repeated results; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame(TEMPLATES if templates is None else templates, "license string, text string")
    known = [(r.license, r.pairs) for r in rows.withColumn("h", word_hashes(_words(F.col("text"))))
             .select("license", F.array_distinct(_pairs(F.col("h"))).alias("pairs")).collect() if r.pairs]
    known = known or [("", [0])]
    widest = (2 - min_similarity) / min_similarity
    text = F.coalesce(F.col("text"), F.lit(""))
    paragraphs = F.filter(F.split(text, "\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    units = docs.select("doc_id", F.size(F.split(text, "\n")).alias("__lines"),
                        F.posexplode(F.concat(F.split(text, "\n"), paragraphs)).alias("unit", "notice"))
    units = (units.withColumn("__hashes", word_hashes(_words(F.col("notice"))))
             .withColumn("__row", _pairs(F.col("__hashes")))
             .withColumn("__pairs", F.array_distinct("__row")).withColumn("__n", F.size("__pairs")))
    n = F.col("__n")
    matches = [F.when(n.between(len(pairs) / widest, len(pairs) * widest), F.struct(
        (F.size(F.array_intersect("__pairs", F.lit(pairs))) * 2.0 / (n + len(pairs))).alias("similarity"),
        F.lit(name).alias("license"))) for name, pairs in known]
    best = F.greatest(*matches, F.lit(None), F.lit(None))
    units = units.withColumn("__whole", best)
    parts = F.transform(_within(F.col("__row"), known, min_similarity), lambda m: F.struct(m["similarity"], m["license"]))
    found = (F.when(F.col("__whole.similarity") >= min_similarity, F.array("__whole"))
             .when(F.col("unit") < F.col("__lines"), parts))
    return (units.select("doc_id", "unit", "notice", F.explode(found).alias("__best"))
            .select("doc_id", "unit", "__best.license", "__best.similarity", "notice"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents of a folder."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
