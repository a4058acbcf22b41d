"""Find the licence of files: from notices in their text, else from a licence file in a directory above.

Every line of a text is compared with known notices by the cosine of their
TF-IDF weights. How rare a notice's word is comes from all lines of all texts;
a word that no notice has weighs as much as one that occurs once. A file without
a notice takes the licence of the nearest directory that has a licence file, its
own one first. All of it is DataFrame operations, on the words of notices only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formaflow.runtime import materialize

RESERVED = "LicenseRef-All-Rights-Reserved"
# Notices by which texts name public licences, under the licences' SPDX names, or reserve all rights.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                     " or promote products derived from this software without specific prior written permission."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (RESERVED, "All rights reserved."),
    (RESERVED, "Copyright (c) All rights reserved."),
]
# Texts of most licences reserve all other rights, and the three BSD clauses begin with the two.
YIELDING = (RESERVED, "BSD-2-Clause")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.75
LEAST_SHARED = 2


def _words(text: Column) -> Column:
    """Different lower-case words; digits with dots inside, such as 2.0, are one word."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"), 1))


def _deciding() -> Column:
    """Of several notices, the one that decides: the nearest, those of ``YIELDING`` only where no other is."""
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, YIELDING)), F.col("license")), F.lit(0))
    rank = F.when(rank == 0, len(YIELDING) + 1).otherwise(rank)
    return F.max(F.struct(rank.alias("rank"), "cosine", "license"))


def own_licences(files: DataFrame, notices: DataFrame) -> DataFrame:
    """(path, license, cosine) for each path whose text has a line like one of the ``notices`` (license, notice)."""
    notices = notices.withColumn("words", _words(F.col("notice")))
    # The words of the notices are few, and the driver holds no others.
    known = sorted({w for r in notices.select("words").collect() for w in r.words})
    vocabulary = F.array(*map(F.lit, known)).cast("array<string>")
    # Only lines with two known words go on; the others can't be near a notice.
    lines = (files.select("path", F.posexplode(F.split("text", r"[\r\n]+")).alias("line", "said"))
             .withColumn("words", _words(F.col("said"))).drop("said")
             .withColumn("shared", F.array_intersect("words", vocabulary)))
    counted = lines.select(F.explode(F.concat("shared", F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counts = {r.word: r["count"] for r in counted.collect()}
    rarest = F.log(F.lit(float(counts.get("", 0) + 2)))
    weights = F.create_map(*[F.lit(x) for w in known for x in (w, float(counts.get(w, 0) + 1))]) if known else None
    if weights is None:
        return files.select("path", F.lit(None).cast("string").alias("license"), F.lit(0.0).alias("cosine")).limit(0)

    def idf(word: Column) -> Column:
        return rarest - F.log(F.coalesce(F.element_at(weights, word), F.lit(1.0))) + F.lit(0.1)

    # A line's cosine is at most the known words' part of its length, so most lines need not be taken apart.
    known_part = F.aggregate("shared", F.lit(0.0), lambda total, word: total + idf(word) ** 2)
    other_part = (F.size("words") - F.size("shared")) * (rarest + F.lit(0.1)) ** 2
    close = (F.size("shared") >= LEAST_SHARED) & (known_part >= (known_part + other_part) * (LEAST_COSINE**2 - 1e-9))

    def weighed(table: DataFrame, *keys: str) -> DataFrame:
        """(keys, word, weight, norm): the table's words with their TF-IDF weight and their text's length."""
        words = table.select(*keys, F.explode("words").alias("word")).distinct().withColumn("weight", idf(F.col("word")))
        return words.withColumn("norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys))))

    near = weighed(lines.filter(close), "path", "line").alias("f")
    model = weighed(notices.dropDuplicates(["license", "notice"]), "license", "notice").alias("n")
    cosine = F.sum(F.col("f.weight") * F.col("n.weight") / F.col("f.norm") / F.col("n.norm"))
    return (near.join(model, F.col("f.word") == F.col("n.word")).groupBy("path", "line", "license", "notice")
            .agg(cosine.alias("cosine")).filter(F.col("cosine") >= LEAST_COSINE)
            .groupBy("path").agg(_deciding().alias("best"))
            .select("path", "best.license", "best.cosine"))


def find_licences(files: DataFrame, notices: DataFrame) -> DataFrame:
    """(path, license, cosine, inherited_from) for every distinct path of ``files`` (path, text).

    inherited_from is the directory whose licence file decided, or null where
    the text has a notice itself, be it one that reserves all rights. Without
    either, license is null too. Of several licence files in a directory, the
    one nearest to its notice counts, those of ``YIELDING`` only if no other does.
    A null path is a file of its own in no directory.
    """
    own = materialize(own_licences(files.filter("path IS NOT NULL"), notices))
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    paths = files.select("path").distinct().withColumn("directory", directory)
    granted = (own.filter(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(directory.alias("above")).agg(_deciding().alias("granted")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (paths.select("directory").distinct().withColumn("above", F.explode(F.array_distinct(above)))
                 .join(granted, "above").groupBy("directory")
                 .agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("nearest")))
    return (paths.join(own, "path", "left").join(inherited, "directory", "left")
            .select("path", F.coalesce("license", "nearest.granted.license").alias("license"), "cosine",
                    F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from")))


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices of ``NOTICES`` as a table."""
    return spark.createDataFrame(NOTICES, "license string, notice string")
