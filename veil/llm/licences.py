"""Find the licence of each file: its own notice, else that of the nearest directory above.

Every stretch of a line that is as long as a licence's notice is compared with
it by the cosine of their TF-IDF vectors. Words are weighted by how many notices
have them, so a verdict depends on the line alone, not on what stands around the
notice or in other files. Files named like a licence file speak for their directory; files
without a notice inherit from the nearest ancestor directory that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.common import work_dir

# The notices that licences ask files to carry, and the titles of their full texts. Words before the bar must all
# stand in a text for it to carry the notice, the rarest first.
NOTICES = [
    ("BSD-3-Clause", "redistribution source binary | Redistribution and use in source and binary forms, with or without"
                     " modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "bsd 2 clause | BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3 clause | BSD 3-Clause License"),
    ("ISC", "isc license | Released under the ISC License."),
    ("ISC", "fee permission distribute | Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted"),
    ("MIT", "mit license | Released under the MIT License."),
    ("MIT", "granted permission charge | Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software"),
    ("Unlicense", "unencumbered public domain | This is free and unencumbered software released into the public domain."),
    ("Proprietary", "reserved rights | All rights reserved."),
]
# Licences with versions: short name, needed words, full name, versions.
_FAMILIES = [
    ("Apache", "apache license", "Apache License", ("1.0", "1.1", "2.0")),
    ("GPL", "gnu general public", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "gnu lesser public", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "gnu affero public", "GNU Affero General Public License", ("3.0",)),
    ("MPL", "mozilla public", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "eclipse public", "Eclipse Public License", ("1.0", "2.0")),
    *((f"CC-{kind}", f"cc {kind.lower().replace('-', ' ')}", f"CC {kind}", ("2.0", "2.5", "3.0", "4.0"))
      for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
]
for _short, _needed, _name, _versions in _FAMILIES:
    NOTICES.append((_short, f"{_needed} | {_name}"))
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NOTICES += [(f"{_short}-{_version}", f"{_needed} {_number} | {_text}") for _text in (
            f"{_name} {_number}", f"{_name}, version {_number}", f"Licensed under the {_name}, version {_number}")]
_UNVERSIONED = {short for short, _, _, _ in _FAMILIES}
# A number's last ".0" says nothing: version 3 is version 3.0.
_WORD = "[a-z]+|[0-9]+(?:[.][1-9][0-9]*)*"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _notice_table() -> tuple[list[tuple[str, list[str], list[str], int]], dict[str, float], float]:
    """Licence, needed words, distinct words and length of each notice; squared weights of all words, and of any other."""
    rows = []
    for licence, notice in NOTICES:
        needed, _, text = notice.partition("|")
        words = re.findall(_WORD, text.lower())
        rows.append((licence, needed.split(), sorted(set(words)), len(words)))
    seen = Counter(w for _, _, words, _ in rows for w in words)
    weight = lambda n: (1 + math.log((len(rows) + 1) / (n + 1))) ** 2
    return rows, {w: weight(n) for w, n in sorted(seen.items())}, weight(0)


def with_own_notice(files: DataFrame, text_col: str = "text", cut: float = 0.6) -> DataFrame:
    """``files`` with ``notice`` in place of the text: the best licence and score over all of its lines, or null."""
    rows, weights, other = _notice_table()
    cue = rf"(?i)\b(?:{'|'.join(sorted({needed[0] for _, needed, _, _ in rows}))})\b"
    weight_of = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    notices = F.array(*[
        F.struct(F.lit(licence).alias("licence"), F.lit(needed).alias("needed"), F.lit(words).alias("words"),
                 F.lit(size).alias("size"), F.lit(sum(weights[w] for w in words)).alias("length"))
        for licence, needed, words, size in rows])
    holds = lambda words, notice: F.size(F.array_except(notice["needed"], words)) == 0

    def cosine(stretch: Column, notice: Column) -> Column:
        def add(sums: Column, word: Column) -> Column:
            weight = F.coalesce(weight_of[word], F.lit(other))
            return F.struct((sums["common"] + F.when(F.array_contains(notice["words"], word), weight).otherwise(0.0)).alias("common"),
                            (sums["length"] + weight).alias("length"))
        return F.aggregate(F.array_distinct(stretch), F.struct(F.lit(0.0).alias("common"), F.lit(0.0).alias("length")), add,
                           lambda sums: sums["common"] / F.sqrt(sums["length"] * notice["length"]))

    def best(words: Column) -> Column:
        def of_notice(notice: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: (
                F.array_contains(notice["words"], F.get(words, i - 1)) & holds(F.slice(words, i, notice["size"]), notice)))
            score = F.array_max(F.transform(starts, lambda i: cosine(F.slice(words, i, notice["size"]), notice)))
            # A stated version goes before the bare name of its licence.
            return F.struct((~notice["licence"].isin(*_UNVERSIONED) & (score >= cut)).alias("exact"),
                            F.round(score, 9).alias("score"), notice["licence"].alias("licence"))
        return F.array_max(F.transform(F.filter(notices, lambda n: holds(words, n)), of_notice))

    # Titles have their version on the next line.
    joined = F.regexp_replace(text_col, r"(?i)\n[ \t]*(?=version [0-9])", " ")
    lines = F.filter(F.split(joined, "\n"), lambda line: line.rlike(cue))
    in_words = F.transform(lines, lambda line: F.regexp_extract_all(
        F.regexp_replace(F.regexp_replace(F.lower(line), "licence", "license"), r"[.]0\b", " "), F.lit(_WORD), F.lit(0)))
    found = F.when(F.col(text_col).rlike(cue), F.array_max(F.transform(in_words, best)))
    return files.withColumn("notice", found).withColumn(
        "notice", F.when(F.col("notice.score") >= cut, F.col("notice"))).drop(text_col)


def find_licences(files: DataFrame, id_col: str, path_col: str = "path", text_col: str = "text",
                  cut: float = 0.6) -> DataFrame:
    """Per row of ``files``: id, path, ``licence``, ``origin`` (notice or inherited), ``licence_dir`` and ``score``.

    All are null where neither the file nor a directory above it has a licence.
    A directory with several licence files takes the best match, ties by name. A
    file without a path keeps its own notice and inherits nothing.
    """
    spark = files.sparkSession
    path = work_dir(spark, "licences")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    (with_own_notice(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text")),
                     "text", cut)
     .withColumn("dir", F.expr("left(path, greatest(length(path) - length(element_at(split(path, '/'), -1)) - 1, 0))"))
     .write.parquet(path))
    own = spark.read.parquet(path)
    by_dir = (own.filter(name.rlike(_LICENCE_FILE) & F.col("notice").isNotNull())
              .groupBy(F.col("dir").alias("licence_dir")).agg(F.max("notice").alias("from_dir")))
    steps = F.split("dir", "/")
    above = (own.filter("notice is null and dir is not null").select("dir").distinct()
             .select("dir", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
             .withColumn("licence_dir", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")))
    nearest = (above.join(by_dir, "licence_dir").groupBy("dir")
               .agg(F.max(F.struct("depth", "licence_dir", "from_dir")).alias("nearest")))
    used = F.coalesce("notice", "nearest.from_dir")
    inherited = F.col("notice").isNull() & F.col("nearest").isNotNull()
    return own.join(nearest, "dir", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), used["licence"].alias("licence"),
        F.when(F.col("notice").isNotNull(), "notice").when(inherited, "inherited").alias("origin"),
        F.when(inherited, F.col("nearest.licence_dir")).alias("licence_dir"), used["score"].alias("score"))
