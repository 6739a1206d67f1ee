"""Licence texts and notices, looked up by a canonical digest.

A text is brought to a canonical form, without case, punctuation, copyright lines and spelling
variants, and its digest is joined with those of known licences.  Whole documents and single
lines are looked up alike.  Everything runs as built-in Spark functions.

The folder ``licence_texts`` holds full licence texts, one file for each, named by its SPDX id.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import BROADCAST_MAX_BYTES, measured_size

# Notices as projects write them in a line of their own.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("All-rights-reserved", "All rights reserved."),
)
# Words that licence texts use for one another, in canonical form; two of them only count within a line.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
             ("non commercial", "noncommercial"), ("organisation", "organization"), ("v", "version"),
             ("acknowledgement", "acknowledgment"), ("holders", "holder"), ("http", "https"))
# Lines end at "\n" alone, and neither pattern reaches over a line's end.
# A text's own "copyright notice" may start a line, so a year, a sign or a blank to fill in must follow.
COPYRIGHT = r"(?imd)^[\s*/#&&[^\n]]*(?:copyright[\x20:]+(?:\(c\)|©|[0-9<{\[])|\(c\)|©).*$"
# Letters and digits; signs in other blocks than these go with ASCII punctuation.
NO_WORD = r"[^a-z0-9\u00C0-\u1FFF\u2070-\uFFFF\n]+"


def canonical_lines(text: Column) -> Column:
    """The lines that hold a word, in lower case with one space between words, without copyright lines.

    The whole text is rewritten at once and split last, which costs far less than line by line.
    """
    # Doubled spaces let neighbouring words be replaced in one go.
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT, "")), NO_WORD, "  ")
    words = F.concat(F.lit("  "), F.replace(words, F.lit("\n"), F.lit("  \n  ")), F.lit("  "))
    for old, new in SPELLINGS:
        words = F.replace(words, F.lit(f" {old.replace(' ', '  ')} "), F.lit(f" {new} "))
    words = F.regexp_replace(words, " v(?=[0-9])", " version ")
    for _ in range(2):  # four spaces at most stand together
        words = F.replace(words, F.lit("  "), F.lit(" "))
    return F.filter(F.transform(F.split(words, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as a table (licence, text); texts also without their title."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("tablewright.llm").joinpath(
        "licence_texts").iterdir() if f.name.endswith(".txt")]
    untitled = [(name, text.strip().partition("\n\n")[2]) for name, text in texts]
    return spark.createDataFrame([*NOTICES, *texts, *untitled], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, licences, n_notices, whole_text) for every distinct id of ``docs``.

    ``licences`` lists what was found, sorted; ``n_notices`` counts lines that are a notice;
    ``whole_text`` says whether a document is a licence from start to end, which is then the only
    one listed, whatever notices the text quotes.  Null and empty
    texts hold none, nor do known texts without a word.  Rows with one id count together.
    """
    known = known if known is not None else known_licences(docs.sparkSession)
    forms = known.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("c")).where("c <> ''")
    # Only what is as long as a known text can be one, so nothing else needs a digest.
    lengths = [r[0] for r in forms.select(F.octet_length("c")).distinct().collect()]
    digests = forms.groupBy(F.sha2("c", 256).alias("digest")).agg(F.min("licence").alias("licence"))
    if measured_size(digests)[1] <= BROADCAST_MAX_BYTES:
        digests = F.broadcast(digests)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    single = F.size("lines") == 1
    # A text of one line is a line and the whole at once.
    parts = F.concat(F.transform("lines", lambda x: F.struct(x.alias("c"), F.lit(True).alias("line"), single.alias("whole"))),
                     F.array(F.struct(F.when(~single, F.array_join("lines", " ")).alias("c"), F.lit(False).alias("line"),
                                      F.lit(True).alias("whole"))))
    looked_up = source.select("id", canonical_lines(F.col("text")).alias("lines")).select("id", F.explode(F.filter(
        parts, lambda p: F.octet_length(p["c"]).isin(lengths))).alias("p"))
    found = (looked_up.select("id", "p.line", "p.whole", F.sha2("p.c", 256).alias("digest")).join(digests, "digest")
             .groupBy("id").agg(F.array_sort(F.coalesce(F.nullif(F.collect_set(F.when(F.col("whole"), F.col("licence"))),
                                                   F.array().cast("array<string>")),
                                          F.collect_set("licence"))).alias("licences"),
                                F.sum(F.col("line").cast("long")).alias("n_notices"), F.max("whole").alias("whole")))
    return source.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0).cast("long")).alias("n_notices"),
        F.coalesce("whole", F.lit(False)).alias("whole_text"))
