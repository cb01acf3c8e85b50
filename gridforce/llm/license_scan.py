"""License phrases and notices in documents, found by diagonal voting.

Phrases that name a license and the notices that licenses ask to be copied are templates. Every run of k
words of every document is hashed and joined with the places of equal runs in the templates. A copy of a
template lies on one diagonal (place in the document minus place in the template), so equal diagonals vote
for the same copy. Words added to or left out of a notice move its rest to a diagonal nearby; such
neighbours are merged. A merged span counts if it holds enough of its template: a phrase as a whole, and
NOTICE_PERCENT percent of a notice's runs.

Only built-in functions are used, so the texts never leave the JVM, and they aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce.catalog import literal_frame

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that stand in licensed works, by label.
NOTICES = {
    "apache": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
              "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
           "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}

#: Words in a run, for phrases and for notices.
PHRASE_RUN, NOTICE_RUN = 2, 5
NOTICE_PERCENT = 75
#: Words that may be added or missing between two parts of one notice.
SLACK = 8

TEMPLATE_SCHEMA = T.StructType([
    T.StructField("template", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("phrase", T.BooleanType()),
    T.StructField("text", T.StringType()),
])

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: An entry of every document that meets no template, so that documents without matches stay.
_PRESENT = -1


def _with_runs(texts: DataFrame) -> DataFrame:
    """Replace `text` by n_words and by hashes of all runs of PHRASE_RUN (`_two`) and of NOTICE_RUN words (`_five`)."""
    # Each step is a projection of its own, so that its arrays are made once.
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _CAPITALS, _CAPITALS.lower())
    df = texts.withColumn("_words", F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""))
    shifted = lambda x, by: F.slice(x, by + 1, F.greatest(F.size(x), F.lit(1)))
    whole = lambda x, run: F.slice(x, F.lit(1), F.greatest(F.size("_words") - (run - 1), F.lit(0)))
    both = lambda x, y, by: F.zip_with(x, shifted(y, by), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_pairs", both("_words", "_words", 1))
    df = df.withColumn("_fours", both("_pairs", "_pairs", 2))
    return df.select(*(c for c in texts.columns if c != "text"), F.size("_words").cast("long").alias("n_words"),
                     whole("_pairs", PHRASE_RUN).alias("_two"), whole(both("_fours", "_words", 4), NOTICE_RUN).alias("_five"))


def template_runs(spark: SparkSession) -> DataFrame:
    """Runs of all templates: template, label, phrase, runs (in the whole template), at (place) and hash."""
    rows = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for label, text in NOTICES.items()]
    table = literal_frame(spark, [(k, label, phrase, text) for k, (text, label, phrase) in enumerate(rows)], TEMPLATE_SCHEMA)
    runs = F.when(F.col("phrase"), F.col("_two")).otherwise(F.col("_five"))
    found = _with_runs(table).select("template", "label", "phrase", F.size(runs).alias("runs"), F.posexplode(runs).alias("at", "hash"))
    present = spark.range(1).select(F.lit(_PRESENT).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"),
                                    F.lit(1).alias("runs"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash"))
    return found.union(present)


def license_spans(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each document.

    `docs` needs `doc_id` and `text`; further columns are ignored. Words are runs of ASCII letters, digits and
    non-ASCII characters, lower-cased from A to Z. Returns one row for each row of `docs`: doc_id, n_words and
    spans, an array of (label, phrase, start, end, share) in text order, in words from 0; share is the part
    of the template's runs that was found. Null and empty texts have no words and no spans.
    """
    # The number of a row, which repeated rows don't share, is the same whenever its part of the table is read again.
    df = _with_runs(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    runs = F.concat(F.array(F.lit(0).cast("long")), F.col("_two"), F.col("_five"))
    df = df.select("row", "doc_id", "n_words", F.posexplode(runs).alias("place", "hash"))
    found = df.join(F.broadcast(template_runs(docs.sparkSession)), "hash")
    # Places go on from the presence entry through all pairs to the longer runs.
    pairs = F.greatest(F.col("n_words") - (PHRASE_RUN - 1), F.lit(0))
    # A document's own zero hash is no sign of its presence, and a run of one length no run of the other.
    length_fits = F.when(F.col("place") == 0, F.col("template") == _PRESENT).otherwise(
        (F.col("template") != _PRESENT) & (F.col("phrase") == (F.col("place") <= pairs)))
    start = F.col("place") - 1 - F.when(F.col("phrase"), 0).otherwise(pairs)
    found = found.where(length_fits).withColumn("start", start).withColumn("diagonal", F.col("start") - F.col("at"))

    document, template = ["row", "doc_id", "n_words"], ["template", "label", "phrase", "runs"]
    votes = found.groupBy(*document, *template, "diagonal").agg(
        F.collect_set("at").alias("places"), F.min("start").alias("start"), F.max("start").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(SLACK)
    votes = votes.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("copy", F.sum("apart").over(order))
    copies = votes.groupBy(*document, *template, "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"), F.min("start").alias("start"), F.max("last").alias("last"))
    enough = 100 * F.col("held") >= F.when(F.col("phrase"), 100).otherwise(NOTICE_PERCENT) * F.col("runs")
    length = F.when(F.col("phrase"), PHRASE_RUN).otherwise(NOTICE_RUN)
    span = F.struct(F.col("start").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"), "label", "phrase",
                    (F.col("held") / F.col("runs")).alias("share"))
    spans = F.collect_list(F.when(enough & (F.col("template") != _PRESENT), span))
    return copies.groupBy(*document).agg(F.sort_array(spans).alias("spans")).select("doc_id", "n_words", "spans")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base (phrases), first_word and last_word (their smallest and largest
    start), base_labels (of phrases), labels (of notices as well), score (the largest share found) and spans."""
    df = license_spans(docs).withColumn("base", F.filter("spans", lambda x: x["phrase"]))
    return df.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), _joined(F.col("base.label")).alias("base_labels"),
        _joined(F.col("spans.label")).alias("labels"), F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"), "spans")
